"""The prefix tree against one built in memory.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from marketlens.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        below[node] = leaves, saved + sum(below[c][1] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("piece", [2, 64])
def test_prefix_trie_equals_one_built_in_memory(spark, monkeypatch, piece):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie, "TOGETHER", 3)
    monkeypatch.setitem(prefix_trie.stored.__globals__["SETTINGS"], "spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(5)
    said = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("user", "one two  three\n")]
    conversations = {c: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 5]))] for c in range(80)}
    # a conversation told in full by half of all, and long ones that part late
    conversations |= {c: [said[0]] * 6 for c in range(100, 180)}
    conversations |= {200 + k: [said[i % 3] for i in range(17 + k)] for k in range(3)}
    rows = [(c, i + 1, *turn, "extra") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, members).select(COLUMNS).collect()), key=repr) == tree_of(conversations)


def test_turns_are_numbered_with_null_first(spark):
    rows = [(1, 5, "b", "x"), (1, None, None, None), (1, 5, "a", "y"), (1, 5, "a", "y"), (None, 1, "a", "z"), (2, -3, "a", None)]
    turns = prefix_trie.numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, turns.collect())) == [
        (1, 1, "", ""), (1, 2, "a", "y"), (1, 3, "a", "y"), (1, 4, "b", "x"), (2, 1, "a", ""),
    ]


def test_no_conversations_make_no_tree(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.numbered_turns(none)).count() == 0
