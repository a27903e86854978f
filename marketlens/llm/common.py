"""Helpers shared by the training-data operators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import run_dir

#: For jobs that write intermediate tables: shuffle files go as each job ends, which bounds the disk
#: in use, and Python gets few rows at once, since texts may be long.
SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}
WORD = re.compile(r"\w+")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: cuts lineage, so that a lost
    executor never repeats the work, and frees the shuffle files behind it."""
    path = run_dir(df.sparkSession, name)
    with frugal(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """SETTINGS hold for the jobs inside."""
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class WordHashes(dict):
    """Remembers the 64-bit hash of each word; starts afresh before it outgrows memory."""

    LIMIT = 250_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, from the words' hashes; shorter texts have one
    shingle, the whole sequence, and texts without words have none."""
    n = max(1, len(words) - length + 1) if len(words) else 0
    out = np.zeros(n, np.uint64)
    for i in range(min(length, len(words))):
        out = (out ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of nodes ``a[i]`` and ``b[i]``; ``label[x]`` is the least node of x's set."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while (label[label] != label).any():
            label = label[label]


def components(links: DataFrame, name: str) -> DataFrame:
    """Connected components of the undirected ``links`` (a, b: long).

    Returns (node, root), one row per linked node, where root is the least node reachable.
    Alternates the large-star and small-star steps: every node's neighbours move to the least
    of them, until nothing changes.  No step gathers a component in one task; the joins on
    busy nodes are split by adaptive execution.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        # edges point from the larger node a to the smaller b
        around = edges.select("a", "b")
        if large:
            around = around.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = around.join(least, "a")
        if large:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.explode(F.array(
                F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                F.struct(F.col("a"), F.col("least").alias("b")),
            )).alias("e")).select("e.*")
        return moved.where("a <> b").distinct()

    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(), name,
    )
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = stored(star(star(edges, large=True), large=False), name)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
