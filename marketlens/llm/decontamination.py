"""Benchmark decontamination: short test items found inside documents of any length.

A document contains an item if it holds at least 80 % of the item's distinct five-word shingles.
Comparing sketches of both would miss short items in long documents, so only the items are
sketched: items are partitioned by size, and each size has as many minimal hashes in its sketch as
a containing document must share at least one of.  Documents are searched for those hashes in one
pass, and what they hit is verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import WORD, WordHashes, shingle_hashes

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Items that one pass over the documents searches for; more items take more passes.
ITEMS_PER_PASS = 50_000


def _shingles(words: list[str], length: int) -> set[str]:
    if not words:
        return set()
    return {" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))}


@dataclass
class Sketch:
    """Minimal hashes of the items whose shingles have ``length`` words: ``hashes`` is sorted, ``item``
    names the item of each."""

    length: int
    hashes: np.ndarray
    item: np.ndarray
    leading: np.ndarray

    def hit(self, words: np.ndarray) -> set[int]:
        """Positions of the items that share a minimal hash with a text of these word hashes."""
        if len(words) < self.length:
            return set()
        found = shingle_hashes(words, self.length)
        found = np.unique(found[self.leading[(found >> np.uint64(44)).astype(np.int64)]])
        low, high = np.searchsorted(self.hashes, found), np.searchsorted(self.hashes, found, "right")
        return {int(i) for a, b in zip(low, high) for i in self.item[a:b]}


@dataclass
class Items:
    """Some test items with their shingles, and a sketch of them for each shingle length."""

    ids: list[int]
    shingles: list[set[str]]
    sketches: list[Sketch]
    min_containment: float

    def within(self, text: str | None, hashes: WordHashes) -> list[tuple[int, float]]:
        """(position of the item, containment) of every item that the text contains."""
        words, found = WORD.findall((text or "").lower()), []
        hashed = hashes.of(words)
        for sketch in self.sketches:
            hit = sketch.hit(hashed)
            if hit:
                own = _shingles(words, sketch.length)
                found += [(i, len(self.shingles[i] & own) / len(self.shingles[i])) for i in hit]
        return sorted((i, share) for i, share in found if share >= self.min_containment)


def sketch_items(rows: list[tuple[int, str]], length: int, min_containment: float) -> Items:
    """Items of fewer than ``length`` words have one shingle, all of it.  Items without words are left
    out: every text would contain them."""
    hashes, ids, shingles = WordHashes(), [], []
    sketched: dict[int, list[np.ndarray]] = {}
    for item_id, text in rows:
        words = WORD.findall((text or "").lower())
        if words:
            own = min(length, len(words))
            found = np.unique(shingle_hashes(hashes.of(words), own))
            largest = 2 ** int(len(found)).bit_length() - 1  # of the item's size partition
            missing = int(largest * (1 - min_containment) + 1e-9)
            least = found[: missing + 1]
            sketched.setdefault(own, []).append(np.stack([least, np.full(len(least), len(ids), np.uint64)]))
            ids.append(item_id)
            shingles.append(_shingles(words, own))
    sketches = []
    for own, parts in sorted(sketched.items()):
        flat, item = np.concatenate(parts, axis=1)
        order, leading = np.argsort(flat), np.zeros(1 << 20, bool)
        leading[(flat >> np.uint64(44)).astype(np.int64)] = True
        sketches.append(Sketch(own, flat[order], item[order].astype(np.int64), leading))
    return Items(ids, shingles, sketches, min_containment)


def item_passes(benchmark: DataFrame, length: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT) -> Iterator[Items]:
    """Sketches of all of ``benchmark`` (item_id, text), in blocks that fit every task."""
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    for k in range(passes):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        yield sketch_items([tuple(r) for r in block.select("item_id", "text").collect()], length, min_containment)


def find_leaks(docs: DataFrame, benchmark: DataFrame, length: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment): one row for each item that a row of ``docs`` contains.

    Words are compared in lower case without punctuation.  An item of fewer than ``length`` words is
    contained where all of it stands in a row.  Repeated rows are answered each.  NULL and empty texts contain nothing and are contained in nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for items in item_passes(benchmark, length, min_containment):

        def search(batches: Iterator[pd.DataFrame], items: Items = items) -> Iterator[pd.DataFrame]:
            hashes = WordHashes()
            for batch in batches:
                rows = [
                    (doc_id, items.ids[i], share)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for i, share in items.within(text, hashes)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "containment"])

        leaks = docs.mapInPandas(search, "doc_id long, item_id long, containment double")
        found = leaks if found is None else found.union(leaks)
    return found


def _holds_any(text: Column, items: Items) -> Column:
    @F.pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield pd.Series([bool(items.within(t, hashes)) for t in texts], dtype="bool")

    return holds(text)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a test item."""
    for items in item_passes(benchmark):
        docs = docs.where(~_holds_any(F.col("text"), items))
    return docs
