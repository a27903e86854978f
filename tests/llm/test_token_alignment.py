"""Token links against a walk over every pair of tokens.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from marketlens.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabularies")

TEXTS = [
    "The quick brown fox, naïve and 1234567 years old.\n\n\tIt didn't  jump!", "", None, " ", "▁not spelled out",
    "<|endoftext|><s>", "日本語のテキスト 💡💡 ünïcödé", "Donaudampfschifffahrtsgesellschaft " * 300, "same text", "same text",
]


def links_of(text: str, model: Tokenizer) -> tuple[list, list, list, list]:
    pieces, tokens_b = token_alignment.piece_tokenizer(os.path.join(FOLDER, "piece_bpe_32k.model"))
    _, tokens_a = token_alignment.byte_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a, b = model.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    spans = []
    for ids, tokens in ((a, tokens_a), (b, tokens_b)):
        ends = [sum(len(tokens.bytes[i]) for i in ids[: n + 1]) for n in range(len(ids))]
        spans.append(list(zip(ids, [0, *ends], ends)))
    cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
    groups = [
        "|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans)
        for start, end in zip([0, *cuts], cuts)
    ]
    return a, b, links, groups


@pytest.mark.parametrize("frequent", [5, token_alignment.FREQUENT_PAIRS])
def test_links_equal_a_walk_over_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    got = {r["doc_id"]: r for r in token_alignment.token_links(docs).collect()}
    assert len(got) == len(TEXTS)
    found = {i: links_of(t, model) for i, t in enumerate(TEXTS) if t and "▁" not in t}
    counts, best = Counter(link for _, _, links, _ in found.values() for link in links), defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, row in got.items():
        if i not in found:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, links, groups = found[i]
        assert tuple(row)[1:] == (
            len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest(),
        )


def test_no_documents(spark):
    assert token_alignment.token_links(spark.createDataFrame([], "doc_id long, text string")).count() == 0
