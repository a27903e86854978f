"""Exact removal of byte strings that an earlier document already has.

Sorting every suffix of a corpus would ship each byte some fifty times.  Instead only anchored
suffixes are sorted: each 50-byte string is represented by the least of its 20-byte grams (by
hash), and neighbouring strings with the same representative form one segment.  Equal strings have
the same representative, so

1. sampled splitters deal the segments into ranges by how their gram begins, and each range is
   sorted by itself; equal grams never lie on both sides of a splitter.  A segment that an earlier
   document holds in full is removed whole;
2. only where different segments share a gram, as at the edges of a repeated passage, are their
   strings compared one by one.

A passage may stand in a large part of all documents.  What repeats among the documents that a task
reads together is decided there, so that only one copy of it has to meet those of other tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored

LENGTH, GRAM = 50, 20
#: Bytes handled at once; longer texts go through in overlapping pieces.
PIECE = 1 << 19
#: Strings whose repeats are decided together.
TOGETHER = 1 << 18
STEP = 0x9E3779B97F4A7C15
#: Bits of a place below the number that tells texts of one doc_id apart.
PLACE_BITS = 37


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, the powers of STEP and those of its inverse."""
    n = 2 * PIECE + 2 * LENGTH
    power = lambda base: np.multiply.accumulate(np.array([1] + [base] * (n - 1), np.uint64))
    values = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)
    return values, power(STEP), power(pow(STEP, -1, 1 << 64))


class Hashes:
    """Hashes of any stretch of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        values, up, self.down = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _pieces(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of some documents together, and of each part: its document's row, offset and start."""
    held, rows, offsets, starts, size = [], [], [], [], 0
    for row, text in enumerate(batch["text"]):
        data = (text or "").encode()
        for at in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
            part = data[at : at + PIECE + LENGTH - 1]
            held.append(part)
            rows.append(row)
            offsets.append(at)
            starts.append(size)
            size += len(part)
            if size >= PIECE:
                yield np.frombuffer(b"".join(held), np.uint8), np.array(rows), np.array(offsets), np.array(starts)
                held, rows, offsets, starts, size = [], [], [], [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.array(rows), np.array(offsets), np.array(starts)


def _decide_here(keys: np.ndarray, content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """``keys`` (none negative), but where an earlier document among these has the same content the
    row is known to repeat: it gets a negative key of its document, away from all other rows."""
    _, same = np.unique(content, return_inverse=True)
    earliest = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(earliest, same, ids)
    return np.where(ids > earliest[same], ~(ids & ((1 << 62) - 1)), keys)


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments: gram and content hashes, doc_id, and place = 64 x first string + strings, below the
    number of the text."""
    width = LENGTH - GRAM + 1
    for batch in batches:
        ids, numbers = batch["doc_id"].to_numpy(), batch["number"].to_numpy() << PLACE_BITS
        for data, rows, offsets, starts in _pieces(batch):
            hashes, n = Hashes(data), len(data)
            at = np.arange(n - GRAM + 1)
            # hash in the high bits, position in the low ones: the least is also the leftmost
            grams = hashes.of(at, at + GRAM)
            least, span = (grams & ~np.uint64((1 << 21) - 1)) | at.astype(np.uint64), 1
            while span * 2 <= width:
                least, span = np.minimum(least[:-span], least[span:]), span * 2
            if span < width:
                least = np.minimum(least[: span - width], least[width - span :])
            anchor = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
            ends = np.append(starts[1:], n)
            part = np.repeat(np.arange(len(starts)), ends - starts)[: len(anchor)]
            whole = np.arange(len(anchor)) + LENGTH <= ends[part]  # strings never cross documents
            new = np.append(True, (anchor[1:] != anchor[:-1]) | ~whole[:-1]) & whole
            first = np.flatnonzero(new)
            strings = np.add.reduceat(whole.astype(np.int64), first)
            own = part[first]
            content = hashes.of(first, first + strings + LENGTH - 1) + strings.astype(np.uint64)
            content, doc_ids = (content >> np.uint64(8)).astype(np.int64), ids[rows[own]]
            begin = anchor[first]
            # the first two bytes, then a hash of all: ranges follow the text, and a common
            # beginning still spreads over several of them
            gram = (data[begin].astype(np.int64) << 55) | (data[begin + 1].astype(np.int64) << 47)
            gram |= (grams[begin] >> np.uint64(17)).astype(np.int64)
            yield pd.DataFrame({
                "gram": _decide_here(gram, content, doc_ids),
                "content": content,
                "doc_id": doc_ids,
                "place": numbers[rows[own]] + (first - starts[own] + offsets[own]) * 64 + strings,
            })


def _strings_of(text: str, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and place of each string in the listed segments of a text."""
    data, places = np.frombuffer(text.encode(), np.uint8), np.sort(places)
    for at in range(0, len(data), PIECE):
        inside = places[(places >= at * 64) & (places < (at + PIECE) * 64)]
        if not len(inside):
            continue
        first, strings = inside // 64 - at, inside % 64
        start = np.repeat(first, strings) + np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        found = Hashes(data[at : at + PIECE + 2 * LENGTH]).of(start, start + LENGTH)
        yield (found >> np.uint64(1)).astype(np.int64), (start + at) * 64 + 1


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash, doc_id and place of each string in the listed segments."""

    def rows(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
        string, ids, places = map(np.concatenate, zip(*held))
        return pd.DataFrame({"string": _decide_here(string, string, ids), "doc_id": ids, "place": places})

    for batch in batches:
        held, size = [], 0
        for doc_id, number, text, listed in zip(batch["doc_id"], batch["number"], batch["text"], batch["places"]):
            for string, places in _strings_of(text, listed):
                held.append((string, np.full(len(string), doc_id), places + (number << PLACE_BITS)))
                size += len(string)
                if size >= TOGETHER:
                    yield rows(held)
                    held, size = [], 0
        if held:
            yield rows(held)


def numbered_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``number``: 0, but from 1 on where one doc_id has several texts."""
    docs = docs.withColumn("said", F.xxhash64("text"))
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "said").distinct()
    several = stored(texts.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    if several.isEmpty():
        return docs.select("doc_id", "text", F.lit(0).cast("long").alias("number"))
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("said"))
    numbers = stored(texts.join(several, "doc_id", "left_semi").withColumn("number", number), "text-numbers")
    return docs.join(numbers, ["doc_id", "said"], "left").select(
        "doc_id", "text", F.coalesce("number", F.lit(0)).cast("long").alias("number")
    )


def _by_text(places: DataFrame) -> DataFrame:
    """(doc_id, number, places) from rows with a place each."""
    return places.groupBy("doc_id", F.shiftright("place", PLACE_BITS).alias("number")).agg(
        F.collect_set(F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)).alias("places")
    )


def with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Join ``places`` (of ``_by_text``) to their texts.

    Ids compare null-safe, though ``places`` has none that is NULL: so no join drops texts without an
    id before they are shuffled, and joins in one job share one shuffle of the texts."""
    own = places.withColumnsRenamed({"doc_id": "own_id", "number": "own_number"})
    of_text = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("number") == F.col("own_number"))
    return docs.join(own, of_text, how).select("doc_id", "number", "text", "places")


def repeated_places(docs: DataFrame) -> DataFrame:
    """(doc_id, number, places): runs of strings to remove, each as 64 x first byte + number of strings."""
    segments = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInPandas(
        _segments, "gram long, content long, doc_id long, place long"
    )
    gram, same = Window.partitionBy("gram"), Window.partitionBy("gram", "content")
    marked = stored(
        segments.repartitionByRange("gram")
        .withColumn("earliest", F.min("doc_id").over(same))
        .withColumn("mixed", F.min("content").over(gram) != F.max("content").over(gram))
        .withColumn("repeated", (F.col("gram") < 0) | (F.col("doc_id") > F.col("earliest")))
        .where("repeated OR mixed").select("doc_id", "place", "repeated"), "repeated-segments",
    )
    open_places = _by_text(marked.where("NOT repeated"))
    strings = with_places(docs, open_places, "inner").mapInPandas(_strings, "string long, doc_id long, place long")
    again = strings.repartition("string").withColumn("earliest", F.min("doc_id").over(Window.partitionBy("string")))
    again = again.where("string < 0 OR doc_id > earliest").select("doc_id", "place")
    return _by_text(marked.where("repeated").select("doc_id", "place").union(again))


def kept_bytes(text: str | None, places: np.ndarray | None) -> tuple[bytes, int, int, int]:
    """What is left of a text, its size, the bytes removed and the number of removed runs."""
    data = (text or "").encode()
    if places is None or not len(places):
        return data, len(data), 0, 0
    change = np.zeros(len(data) + 1, np.int64)
    first = np.asarray(places) // 64
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(first + np.asarray(places) % 64 + LENGTH - 1, len(data)), -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row of ``docs`` (doc_id, text).

    Removes each byte covered by a 50-byte string (of the text as UTF-8) that also starts in a
    document with a smaller doc_id.  NULL texts are empty.  Rows that share a doc_id take nothing from
    each other, whether their texts are equal or not.  Rows without a doc_id lose nothing and take nothing from others.
    """
    docs = numbered_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [kept_bytes(t, p) for t, p in zip(batch["text"], batch["places"])]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_bytes": [f[1] for f in found], "n_removed": [f[2] for f in found],
                "n_spans": [f[3] for f in found], "kept_sha256": [hashlib.sha256(f[0]).hexdigest() for f in found],
            })

    kept = with_places(docs, repeated_places(docs), "left").mapInPandas(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    return stored(kept, "kept-texts")
