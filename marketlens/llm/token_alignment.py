"""Token links between two tokenizers, for moving per-token values from one vocabulary to another.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same byte, the text falls
into groups; inside a group every token is linked to the tokens of the other kind that it overlaps.
Most groups hold one token of each kind, and they come in runs: within a run the n-th end of one
side equals the (n + shift)-th end of the other.  Runs are found by comparing ever longer stretches
at the current shift.  Only what lies between two runs is walked token by token, after which the
shift is another one.

How often two vocabulary entries are linked is counted over all documents.  Few pairs make up most
links: those are sent to every task, up to a fixed number, and all others are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from operator import ne

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import frugal, stored

#: Linked id pairs that every task may hold, 20 bytes each.
FREQUENT_PAIRS = 1 << 20
#: Pairs that a task counts before it passes them on.
COUNTED_TOGETHER = 1 << 20
#: How the byte-level vocabulary splits a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, the others numbered from 256 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, with their sizes and the digits of their ids, by id."""

    def __init__(self, tokens: dict[int, bytes]):
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.size = np.array([len(t) for t in self.bytes])
        width = len(str(len(self.bytes)))
        names = np.array([str(i).encode() for i in range(len(self.bytes))], f"S{width + 1}")
        self.digits = names.view(np.uint8).reshape(-1, width + 1)
        self.n_digits = np.char.str_len(names)


@cache
def byte_tokenizer(path: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """The byte-level BPE vocabulary in a ``tokenizers`` JSON file, whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    special, letters = {t["id"] for t in made["added_tokens"]}, _byte_letters()
    tokens = {i: bytes(map(letters.__getitem__, t)) for t, i in made["model"]["vocab"].items() if i not in special}
    ranks = {token: i for i, token in tokens.items()}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), Vocabulary(tokens)


@cache
def piece_tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """A SentencePiece model; control and unknown tokens stand for no bytes."""
    model, tokens = sentencepiece.SentencePieceProcessor(model_file=path), {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            tokens[i] = bytes([int(piece[3:5], 16)])
        elif not model.is_control(i) and not model.is_unknown(i):
            tokens[i] = piece.replace("▁", " ").encode()
    return model, Vocabulary(tokens)


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Positions of the tokens of either side that end where no token of the other side ends.

    ``a`` and ``b`` are the ends of the tokens, increasing up to the same last one.
    """
    inner_a, inner_b = [], []
    at, shift, size = 0, 0, len(a)
    while at < size:
        step = 8
        while (x := a[at : at + step]) == (y := b[at + shift : at + shift + step]):
            at += step
            if at >= size:
                return inner_a, inner_b
            step *= 2
        i = at + list(map(ne, x, y)).index(True)
        j = i + shift
        p, q = a[i], b[j]
        while p != q:  # the group between two runs
            if p < q:
                inner_a.append(i)
                i += 1
                p = a[i]
            else:
                inner_b.append(j)
                j += 1
                q = b[j]
        at, shift = i + 1, j - i
    return inner_a, inner_b


@dataclass
class Alignment:
    """Number of groups of one text, the ids at either end of each link, and the digest of the groups."""

    n_groups: int
    linked_a: np.ndarray
    linked_b: np.ndarray
    sha256: str


def align(a: np.ndarray, b: np.ndarray, tokens_a: Vocabulary, tokens_b: Vocabulary) -> Alignment:
    """Groups and links of the ids ``a`` and ``b``, whose tokens spell the same bytes.

    The digest is that of all groups in order: the ids of each side joined by commas, the sides by a
    bar, the groups by semicolons.
    """
    ends_a, ends_b = tokens_a.size[a].cumsum(), tokens_b.size[b].cumsum()
    inner_a, inner_b = (np.array(x, np.int64) for x in inner_tokens(ends_a.tolist(), ends_b.tolist()))
    last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
    last_a[inner_a] = last_b[inner_b] = False
    close_a, close_b = np.flatnonzero(last_a), np.flatnonzero(last_b)  # last tokens of each group
    # a link for every byte at which some token ends
    linked_a = np.concatenate([close_a, inner_a, np.searchsorted(ends_a, ends_b[inner_b])])
    linked_b = np.concatenate([close_b, np.searchsorted(ends_b, ends_a[inner_a]), inner_b])

    # tokens of a group stand together, those of a first, each before its separator
    place_a = np.arange(len(a)) + np.append(0, close_b + 1)[last_a.cumsum() - last_a]
    place_b = np.arange(len(b)) + close_a[last_b.cumsum() - last_b] + 1
    width = max(tokens_a.digits.shape[1], tokens_b.digits.shape[1])
    text = np.zeros((len(a) + len(b), width), np.uint8)
    for place, ids, tokens, last, sign in ((place_a, a, tokens_a, last_a, b"|"), (place_b, b, tokens_b, last_b, b";")):
        digits = tokens.digits[ids]
        digits[np.arange(len(ids)), tokens.n_digits[ids]] = np.where(last, sign[0], b","[0])
        text[place, : digits.shape[1]] = digits
    said = text.tobytes().translate(None, b"\0")[:-1]  # without what the digits leave free
    return Alignment(len(close_a), a[linked_a], b[linked_b], hashlib.sha256(said).hexdigest())


def _counted(pairs: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs."""
    if times is None:
        return np.unique(pairs, return_counts=True)
    found, which = np.unique(pairs, return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, which, times)
    return found, total


def _aligned(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """One row per row of ``docs``: its figures, and its distinct linked pairs (a << 32 | b) with
    how often each occurs, as bytes of 64-bit and 32-bit integers."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (model_a, tokens_a), (model_b, tokens_b) = byte_tokenizer(byte_bpe), piece_tokenizer(pieces)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spaced = " " + (text or "")
                a, b = model_a.encode_ordinary(spaced), model_b.encode(spaced[1:])
                data = spaced.encode()
                if not text or any(b"".join(map(t.bytes.__getitem__, i)) != data for t, i in ((tokens_a, a), (tokens_b, b))):
                    rows.append((0, 0, 0, 0, "", b"", b""))
                    continue
                found = align(np.array(a), np.array(b), tokens_a, tokens_b)
                pairs, times = _counted(found.linked_a << 32 | found.linked_b)
                rows.append((len(a), len(b), found.n_groups, len(found.linked_a), found.sha256,
                             pairs.tobytes(), times.astype(np.uint32).tobytes()))
            names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
            out = pd.DataFrame(rows, columns=names)
            yield batch[["row", "doc_id"]].join(out.set_index(batch.index))

    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    ).mapInPandas(each, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, links, best) over all documents; best marks the most frequent pairs of a second id."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            pairs += [np.frombuffer(p, np.int64) for p in batch["pairs"]]
            times += [np.frombuffer(t, np.uint32) for t in batch["times"]]
            found = _counted(np.concatenate(pairs), np.concatenate(times))
            pairs, times = [found[0]], [found[1]]
            if len(found[0]) > COUNTED_TOGETHER:
                yield pd.DataFrame({"pair": found[0], "links": found[1]})
                pairs, times = [found[0][:0]], [found[1][:0]]
        yield pd.DataFrame({"pair": pairs[0], "links": times[0]})

    counts = aligned.select("pairs", "times").mapInPandas(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    # at most one row for each id of the first vocabulary
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    return counts.withColumn("best", F.col("links") == F.max("links").over(same_b))


def token_links(docs: DataFrame, byte_bpe: str | None = None, pieces: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row of
    ``docs`` (doc_id, text).

    ``byte_bpe`` is the path of a byte-level BPE vocabulary (``tokenizers`` JSON) that encodes a space
    and the text, ``pieces`` that of a SentencePiece model that adds the space itself; every executor
    must see them.  By default they are byte_bpe_50k.json and piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names.

    n_a and n_b count the tokens, n_groups the stretches between bytes at which tokens of both end,
    n_links the pairs of overlapping tokens.  How often two ids are linked is counted over all rows:
    count_sum adds that up over the links of the text, and n_best counts its links whose pair is the
    most frequent one of its second id (ties included).  Repeated rows count each time.  NULL and empty
    texts, and those that a tokenizer does not spell out byte by byte, have zeros and an empty digest.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_bpe = byte_bpe or os.path.join(folder, "byte_bpe_50k.json")
    pieces = pieces or os.path.join(folder, "piece_bpe_32k.model")
    aligned = stored(_aligned(docs, byte_bpe, pieces), "aligned-tokens")
    counts = stored(_pair_counts(aligned), "token-pairs")
    with frugal(docs.sparkSession):
        frequent = counts.orderBy(F.desc("links"), "pair").limit(FREQUENT_PAIRS).toPandas().sort_values("pair")
    known = docs.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "links", "best")))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, links, best = known.value
        for batch in batches:
            rows = []
            for pairs, times in zip(batch["pairs"], batch["times"]):
                pairs, times = np.frombuffer(pairs, np.int64), np.frombuffer(times, np.uint32).astype(np.int64)
                at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                found = keys[at] == pairs if len(keys) else np.zeros(0, bool)
                at, often = at[found], times[found]
                rare = [{"pair": p, "times": t} for p, t in zip(pairs[~found].tolist(), times[~found].tolist())]
                rows.append((int(often @ best[at]), int(often @ links[at]), rare))
            yield batch[["row"]].join(pd.DataFrame(rows, columns=["n_best", "count_sum", "rare"], index=batch.index))

    looked_up = stored(aligned.select("row", "pairs", "times").mapInPandas(
        look_up, "row long, n_best long, count_sum long, rare array<struct<pair:long,times:long>>"), "known-links")
    others = (
        looked_up.select("row", F.inline("rare")).join(counts, "pair")
        .select("row", (F.col("times") * F.col("best").cast("int")).alias("n_best"), (F.col("times") * F.col("links")).alias("count_sum"))
    )
    sums = looked_up.select("row", "n_best", "count_sum").union(others).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return aligned.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
