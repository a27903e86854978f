"""The prefix tree of conversations: which of them begin alike, and how much reuse would save.

A node stands for the first d turns that some conversations share; they are its members.  Sorted by
their turns, the members of a node are neighbours, and every two neighbours among them agree on d
turns at least.  So each prefix searches for the ends of its interval to the left and to the right by
itself, in a table that holds the least agreement over 1, 2, 4, ... neighbours.

Nothing needs a whole conversation or a whole table in one place:

* conversations are cut into pieces of 64 turns, and a piece is sorted among those that follow the
  same turns;
* sorted pieces are searched a batch at a time, and what a node has in several batches is added up.

Sums over a subtree become sums over its members: every node belongs to its least member, and a
conversation brings one figure for all nodes that belong to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored
from marketlens.llm.mixing import word_count
from marketlens.operators.ranking import SortKey, add_positions

#: Turns of a piece, and pieces whose hashes are added up together.
PIECE, TOGETHER = 64, 4_096
NODE = ["depth", "a", "b"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with turn counting from 1 in each conversation.

    Turns follow their given number, NULL first, then role and text; NULL roles and texts become
    empty.  Repeated rows are turns of their own, rows without a conv_id are left out.
    """
    turns = stored(conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").isNotNull().cast("int").alias("placed"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    ), "turns")
    order = [SortKey(c) for c in ("conv_id", "placed", "turn", "role", "text")]
    placed = stored(add_positions(turns, order, "row").select("conv_id", "position", "role", "text"), "placed-turns")
    first = placed.groupBy("conv_id").agg(F.min("position").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", (F.col("position") - F.col("first") + 1).alias("turn"), "role", "text")


def _pieces(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Pieces of every member: their turns as pairs of hashes (of turn number, role and text), the
    words of each turn, and both added up over the conversation's earlier pieces."""
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64("role", "text", "turn").alias("a"), F.xxhash64("turn", "text", "role").alias("b"),
        word_count(F.col("text")).alias("words"),
    )
    piece = F.floor((F.col("turn") - 1) / PIECE).cast("long")
    gathered = hashed.groupBy("conv_id", piece.alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "a", "b", "words"))).alias("turns"),
        F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b"), F.sum("words").alias("own_words"),
    )
    own = {"a": F.bit_xor, "b": F.bit_xor, "words": F.sum}
    whole = members.select("conv_id").distinct().join(gathered, "conv_id", "left").select(
        "conv_id", F.coalesce("piece", F.lit(0)).alias("piece"),
        F.coalesce(F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))), F.array().cast("array<bigint>")).alias("hashes"),
        F.coalesce(F.transform("turns", lambda t: t["words"]), F.array().cast("array<bigint>")).alias("words"),
        *(F.coalesce(f"own_{c}", F.lit(0)).alias(f"own_{c}") for c in own),
    ).withColumn("block", F.floor(F.col("piece") / TOGETHER))
    whole = stored(whole, "conversation-pieces")
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    blocks = whole.groupBy("conv_id", "block").agg(*(add(f"own_{c}").alias(f"own_{c}") for c, add in own.items()))
    earlier = blocks.select(
        "conv_id", "block", *(add(f"own_{c}").over(before("conv_id", "block")).alias(f"earlier_{c}") for c, add in own.items())
    ).where("block > 0")
    near = {f"near_{c}": F.coalesce(add(f"own_{c}").over(before("conv_id", "block", "piece")), F.lit(0)) for c, add in own.items()}
    far = {c: F.coalesce(f"earlier_{c}", F.lit(0)) for c in own}
    return whole.withColumns(near).join(earlier, ["conv_id", "block"], "left").select(
        "conv_id", (F.col("piece") * PIECE).alias("from_turns"), "hashes", "words", *(f"own_{c}" for c in own),
        far["a"].bitwiseXOR(F.col("near_a")).alias("from_a"), far["b"].bitwiseXOR(F.col("near_b")).alias("from_b"),
        (far["words"] + F.col("near_words")).alias("from_words"),
    )


def least_over_runs(values: np.ndarray) -> np.ndarray:
    """Row s holds the least of the 2^s values from each place on; -2 where they run out."""
    table = [values]
    while 2 ** len(table) <= len(values):
        last, half = table[-1], 2 ** (len(table) - 1)
        longer = np.full(len(values), -2, np.int64)
        longer[: len(values) - 2 * half + 1] = np.minimum(last[: len(values) - 2 * half + 1], last[half : len(values) - half + 1])
        table.append(longer)
    return np.array(table)


def extents(agreement: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the sorted rows that share the first ``depth`` turns of ``row``.

    ``agreement[i]`` is the number of turns on which rows i - 1 and i agree.
    """
    table, n = least_over_runs(agreement), len(agreement)
    left, right = row.copy(), row.copy()
    for s in reversed(range(len(table))):
        at = left - 2**s + 1
        left -= np.where((at > 0) & (table[s][np.maximum(at, 0)] >= depth), 2**s, 0)
        at = right + 1
        right += np.where((at < n) & (table[s][np.minimum(at, n - 1)] >= depth), 2**s, 0)
    return left, right


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes in each batch of sorted pieces, with what their members in the batch add to them."""
    for batch in batches:
        n, size = len(batch), batch["words"].map(len).to_numpy()
        taken = np.arange(size.max()) < size[:, None]
        hashes = np.zeros((n, taken.shape[1] + 1, 2), np.int64)  # of the turns up to each place
        words = np.zeros((n, taken.shape[1] + 1), np.int64)
        hashes[:, 0] = batch[["from_a", "from_b"]]
        words[:, 0] = batch["from_words"]
        hashes[:, 1:][taken] = np.concatenate(batch["hashes"].tolist()).reshape(-1, 2)
        words[:, 1:][taken] = np.concatenate(batch["words"].tolist())
        np.bitwise_xor.accumulate(hashes, axis=1, out=hashes)
        words.cumsum(1, out=words)

        start = batch["from_turns"].to_numpy()
        alike = (hashes[1:] == hashes[:-1]).all(2) & (start[1:] == start[:-1])[:, None]
        alike[:, 1:] &= taken[1:] & taken[:-1]
        agreement = np.append(-1, np.logical_and.accumulate(alike, axis=1).sum(1) - 1)
        # the turns before a piece are a node of the piece before
        row, depth = np.nonzero(np.column_stack([start == 0, taken]))
        left, right = extents(agreement, row, depth)
        row, depth, right = (x[left == row] for x in (row, depth, right))

        ids = batch["conv_id"].to_numpy()
        least, level = least_over_runs(ids), np.log2(right - row + 1).astype(int)
        total = lambda column: np.append(0, batch[column].to_numpy().cumsum())
        between = lambda sums: sums[right + 1] - sums[row]
        above = np.maximum(depth - 1, 0)
        yield pd.DataFrame({
            "depth": start[row] + depth, "a": hashes[row, depth, 0], "b": hashes[row, depth, 1],
            "up_a": hashes[row, above, 0], "up_b": hashes[row, above, 1], "before": words[row, above],
            "n_convs": right - row + 1, "least": np.minimum(least[level, row], least[level, right - 2**level + 1]),
            "shared": between(total("shared")), "leaves": between(total("leaf")),
        })


def _found_nodes(pieces: DataFrame) -> DataFrame:
    """``pieces`` sorted and searched for nodes; a node may come in several rows."""
    order = ["from_turns", "from_a", "from_b", "hashes", "conv_id"]
    ready = stored(pieces.repartitionByRange(*order).sortWithinPartitions(*order), "sorted-pieces")
    return ready.mapInPandas(_nodes, ", ".join(f"{c} long" for c in (
        *NODE, "up_a", "up_b", "before", "n_convs", "least", "shared", "leaves")))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the conv_ids of each node, which come one after the other."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for key, ids in batch.groupby(["depth", "a", "b"], sort=False)["conv_id"]:
            said = ",".join(map(str, ids)).encode()
            if key == node:
                digest.update(b"," + said)
                continue
            if node is not None:
                rows.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(said)
        yield pd.DataFrame(rows, columns=[*NODE, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role,
    text), whose turns count from 1 in each (see ``numbered_turns``).

    ``members`` (conv_id) names all conversations if some have no turns; those end at the root, the
    beginning without turns.  Columns: conv_id, the least member; depth, the number of turns;
    parent_conv_id, that of the beginning one turn shorter (NULL at the root); n_convs, the members;
    n_children; n_leaves, the nodes without children in the subtree; saved_tokens, the words that need
    not be processed again if every shared turn of the subtree is processed once; ends_sha256, of the
    ascending, comma-joined conv_ids of members that end here.

    Without conversations the result is empty.  Turns are told apart by two 64-bit hashes.
    """
    pieces = stored(_pieces(turns, turns if members is None else members), "linked-pieces")
    nothing = {"shared": F.lit(0).cast("long"), "leaf": F.lit(0).cast("long")}
    nodes = stored(
        _found_nodes(pieces.withColumns(nothing)).groupBy(*NODE).agg(
            F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("before").alias("before"),
            F.sum("n_convs").alias("n_convs"), F.min("least").alias("least"),
        ), "nodes",
    )
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    tree = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "tree")

    # words of a conversation that a lesser one has too, and whether it stands for a leaf
    owners = tree.groupBy(F.col("least").alias("conv_id")).agg(
        F.min_by("before", "depth").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf")
    )
    whole = pieces.groupBy("conv_id").agg(
        F.sum(F.size("words")).alias("depth"), F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"), F.sum("own_words").alias("all_words")
    )
    figures = stored(whole.join(owners, "conv_id", "left").select(
        "conv_id", *NODE, F.coalesce("shared", "all_words").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    ), "conversation-figures")
    sums = _found_nodes(pieces.join(figures.select("conv_id", "shared", "leaf"), "conv_id")).groupBy(*NODE).agg(
        F.sum("shared").alias("shared"), F.sum("leaves").alias("n_leaves")
    )
    ends = figures.select("conv_id", *NODE).repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInPandas(
        _digests, "depth long, a long, b long, ends_sha256 string"
    )
    parents = tree.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("least").alias("parent_conv_id"))
    own = figures.select(F.col("conv_id").alias("least"), F.col("shared").alias("own_shared"))
    saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("before")
    return (
        tree.join(sums, NODE).join(own, "least").join(parents, ["depth", "up_a", "up_b"], "left").join(ends, NODE, "left")
        .select(F.col("least").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
