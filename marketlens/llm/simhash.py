"""Near-duplicate documents by 64-bit SimHash fingerprints.

Candidate pairs come from a table of distances to reference fingerprints.  The references form
five families; those of one family differ from the base reference only inside one fifth of the
bits, so the differences between their distances and the base's depend on that fifth alone.
Two fingerprints that differ in at most three bits agree on at least two fifths, hence on the
distance differences of two families: grouping by every pair of families misses no link.
Inside a group, pairs whose distances to any reference differ by more than the limit are
discarded (the triangle inequality rules them out), and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import components, merge_labels, stored

MAX_BITS = 3
FAMILIES = [range(0, 13), range(13, 26), range(26, 39), range(39, 52), range(52, 64)]
PER_FAMILY = 8
#: Fingerprints of a group that one task compares with as many others.
BLOCK = 1024


def _references() -> tuple[int, list[list[int]]]:
    base = xxhash.xxh64_intdigest("base")
    families = []
    for f, bits in enumerate(FAMILIES):
        inside = sum(1 << b for b in bits)
        families.append(
            [base ^ (xxhash.xxh64_intdigest(f"{f}:{i}") & inside) for i in range(PER_FAMILY)]
        )
    return base, families


BASE, REFERENCES = _references()
TABLE = np.array([BASE] + [r for family in REFERENCES for r in family], np.uint64)


def _fingerprint(text: str | None, length: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) <= length:
        hashes = [digest(join(words), 42)]
    else:
        hashes = [digest(join(s), 42) for s in zip(*(words[i:] for i in range(length)))]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = np.array(hashes[at : at + 100_000], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes))
    return int(bits.view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of the text's word shingles (A-Z lower-cased, split at ASCII white space).

    A text with fewer words has one shingle; a NULL or empty text has fingerprint zero.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _keys() -> list[Column]:
    """One grouping key for each pair of families."""
    apart = lambda r: F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(r)).cast("long")))
    base = apart(BASE)
    parts = [F.concat_ws(",", *(apart(r) - base for r in family)) for family in REFERENCES]
    return [
        F.xxhash64(F.lit(f"{i},{j}"), parts[i], parts[j])
        for i, j in combinations(range(len(FAMILIES)), 2)
    ]


def _near(table: np.ndarray, fps: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the pairs (a[i], b[i]) differ in at most ``max_bits`` bits."""
    near = np.abs(table[a] - table[b]).max(1, initial=0) <= max_bits
    near[near] = np.bitwise_count(fps[a[near]] ^ fps[b[near]]) <= max_bits
    return near


def _distances(fps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fps[:, None] ^ TABLE[None, :]).astype(np.int8)


def _links_within(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of the first one that it reaches over links."""
    table, label = _distances(fps), np.arange(len(fps))
    for at in range(0, len(fps), 256):
        rows = table[at : at + 256]
        likely = np.abs(rows[:, None, 0] - table[None, :, 0]) <= max_bits
        for k in range(1, len(TABLE), PER_FAMILY):  # one reference of each family, then all
            likely &= np.abs(rows[:, None, k] - table[None, :, k]) <= max_bits
        a, b = np.nonzero(likely)
        a += at
        a, b = a[a < b], b[a < b]
        near = _near(table, fps, a, b, max_bits)
        label = merge_labels(label, a[near], b[near])
    return label


def near_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``max_bits`` (three or fewer)
    bits; component_id is the least doc_id reachable over links.  Copies share a fingerprint and
    are compared once.  Texts without words share fingerprint zero.  Rows without a doc_id keep
    their group's component_id but never name one.  Other columns are ignored.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the reference table finds differences of up to {MAX_BITS} bits")
    prints = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                    fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints",
    )
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprint-classes")

    keyed = classes.select("fp", F.explode(F.array(*_keys())).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), "parts").cast("int")
    blocks = (
        keyed.join(sizes, "key").withColumn("parts", parts).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fp").alias("fps"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [g for g in batch["fps"] if len(g) == 2]  # most groups: compared all at once
            fps = np.array(pairs, np.int64).reshape(-1)
            first = np.arange(0, len(fps), 2)
            near = _near(_distances(fps.view(np.uint64)), fps.view(np.uint64), first, first + 1, max_bits)
            found = [(fps[first[near]], fps[first[near] + 1])]
            for group in batch["fps"]:
                if len(group) > 2:
                    fps = np.asarray(group, np.int64)
                    root = _links_within(fps.view(np.uint64), max_bits)
                    linked = root != np.arange(len(fps))
                    found.append((fps[linked], fps[root[linked]]))
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    links = blocks.select("fps").mapInPandas(compare, "a long, b long")
    linked = components(links, "fingerprint-links")
    least = (
        linked.join(classes, linked["node"] == classes["fp"]).groupBy("root")
        .agg(F.min("least").alias("reach"))
    )
    reach = linked.join(least, "root").select(F.col("node").alias("fp"), "reach")
    groups = classes.join(reach, "fp", "left").select("fp", F.coalesce("reach", "least").alias("component_id"))
    return prints.join(stored(groups, "fingerprint-groups"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one of least doc_id.

    Of rows that share a doc_id and a fingerprint, such as repeated rows, one stays.  Other texts under
    one doc_id are judged each by itself.
    Rows without a doc_id stay, as nothing names them.
    """
    groups = stored(near_groups(docs, shingle_words, max_bits), "near-groups")
    repeated = stored(groups.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id"), "repeated-ids")
    surplus = stored(groups.where("doc_id <> component_id").select("doc_id"), "near-copies")
    if repeated.isEmpty():
        return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
    kept = docs.join(surplus.union(repeated), "doc_id", "left_anti").select(*docs.columns)
    # few rows: their fingerprints tell which of the rows with their doc_id they are
    said = F.lower(F.lpad(F.hex(fingerprint(F.col("text"), shingle_words)), 16, "0"))
    own = groups.where("doc_id = component_id").select(F.col("doc_id").alias("own_id"), F.col("fingerprint").alias("own_print")).distinct()
    same = (F.col("doc_id") == F.col("own_id")) & (F.col("said") == F.col("own_print"))
    again = docs.join(repeated, "doc_id", "left_semi").withColumn("said", said).join(own, same, "left_semi")
    return kept.union(again.dropDuplicates(["doc_id", "said"]).select(*docs.columns))
