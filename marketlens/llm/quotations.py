"""Conversations rebuilt from messages that quote each other.

Replies carry what they answer behind ``>`` marks, nested once more for every earlier reply, often
without the oldest ones.  With one level of marks removed, a quotation is the original message: its
own text and what that quoted in turn.  Hashes of both together, of the text alone and of its
paragraphs link replies to originals.  Every quoted level is looked up, so a reply still finds its
conversation if the message that it answers is empty, edited or lost.  Whole messages of any level
come before paragraphs.  A paragraph that many messages share, such as a signature or notice, tells
nothing below text that nobody wrote; it links a reply if all that is quoted with it is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored
from marketlens.operators.ranking import _bucket_expr

MARKS = re.compile(r"(?:[ \t]*>[ \t]?)*")
INTRODUCTION = re.compile(r"(?i)[^\n]*\b(?:wrote|writes|schrieb|escribió|écrit)\s*:\s*")


def split_levels(text: str | None) -> dict[int, str]:
    """Texts by the number of marks before their lines; 0 is the message's own text."""
    levels: dict[int, list[str]] = {0: []}
    deepest = 0
    for line in (text or "").split("\n"):
        marks = MARKS.match(line)
        depth = marks[0].count(">")
        if depth > deepest:
            for level, lines in levels.items():
                if deepest <= level < depth and lines and INTRODUCTION.fullmatch(lines[-1]):
                    lines.pop()
            deepest = depth
        levels.setdefault(depth, []).append(line[marks.end() :])
    return {depth: "\n".join(lines).strip() for depth, lines in sorted(levels.items())}


def passage_hash(text: str) -> int | None:
    """Hash of a passage whatever its case, line breaks and marks; None without words."""
    words = " ".join(w for w in text.lower().split() if w.strip(">"))
    return xxhash.xxh64_intdigest(words) - (1 << 63) if words else None


#: Words that a paragraph needs to tell one message from others, and most messages that may hold it if it stands by unknown text.
TELLING_WORDS, MOST_HOLDERS = 4, 20


def _hashes(passages: Iterable[str]) -> list[int]:
    return [k for k in dict.fromkeys(map(passage_hash, passages)) if k is not None]


def _keys(own: str, below: str) -> tuple[list[int], list[int], list[int]]:
    """Hashes of a text with what it quotes and of the text alone, of its telling paragraphs, and of all paragraphs."""
    whole = _hashes([f"{own}\n{below}" if own else "", own])
    paragraphs = re.split(r"\n\s*\n", own)
    telling = _hashes(p for p in paragraphs if len(p.split()) >= TELLING_WORDS)
    return whole, [k for k in telling if k not in whole], _hashes(paragraphs)


def _nearest_originals(parsed: DataFrame) -> DataFrame:
    """(message_id, rank, original): for each quoted passage the last earlier message that holds it.

    The passages of one hash are parted by ranges of message_id, so that no task gets all messages
    with a common opening.  What a range lacks comes from the ranges before it.
    """
    ranges = int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = parsed.approxQuantile("message_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    bounds = [(int(b),) for b in sorted(set(bounds))]
    placed = parsed.withColumn("range", _bucket_expr([F.col("message_id")], bounds, 0, len(bounds)))
    paragraphs = placed.select("message_id", "range", F.explode("paragraphs").alias("key"))
    common = paragraphs.groupBy("key").count().where(F.col("count") > MOST_HOLDERS)
    # shared paragraphs have keys of their own, so that they never stand before a whole message
    shared = F.xxhash64("key").alias("key")
    originals = (
        placed.select("message_id", "range", F.explode("originals").alias("key"))
        .union(paragraphs.join(common, "key", "left_anti").select("message_id", "range", "key"))
        .union(paragraphs.join(common, "key", "left_semi").select("message_id", "range", shared))
        .select("message_id", "range", F.lit(None).cast("int").alias("rank"), "key")
    )
    pieces = placed.select("message_id", "range", F.size("wanted").alias("others"), F.posexplode("pieces").alias("place", "piece")).select(
        "message_id", "range", (F.col("others") + F.col("place")).alias("rank"), "piece.level", "piece.key"
    )
    known = parsed.select(F.explode("held").alias("key")).distinct()
    with_unknown = pieces.join(known, "key", "left_anti").select("message_id", "level").distinct()
    quotes = placed.select("message_id", "range", F.posexplode("wanted").alias("rank", "key")).union(
        pieces.join(common, "key", "left_semi").join(with_unknown, ["message_id", "level"], "left_anti")
        .select("message_id", "range", "rank", shared)
    )
    passages = originals.union(quotes).withColumn("original", F.when(F.col("rank").isNull(), F.col("message_id")))

    # a message's quotations stand before its own passages, which they cannot quote
    so_far = Window.partitionBy("key", "range").orderBy("message_id", F.col("rank").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    ranges_before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        passages.groupBy("key", "range").agg(F.max("original").alias("last"))
        .select("key", "range", F.max("last").over(ranges_before).alias("earlier")).where("earlier IS NOT NULL")
    )
    return (
        passages.withColumn("original", F.last("original", ignorenulls=True).over(so_far)).where("rank IS NOT NULL")
        .join(earlier, ["key", "range"], "left")
        .select("message_id", "rank", F.coalesce("original", "earlier").alias("original")).where("original IS NOT NULL")
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """(message_id, conversation_id, parent_id, depth, text) of every row of ``messages`` (message_id, text).

    parent_id is the message that this one quotes: a whole message wins over a paragraph, then the
    least nested quotation, and among equal originals the last one before this message.  Only earlier
    messages (of smaller id) can be quoted.
    conversation_id is the first message of the thread and depth the number of messages before this
    one in its line of replies, so that (conversation_id, depth, message_id) is reply order.  text
    is without quotations.  Messages that quote nothing known begin a conversation; NULL texts count
    as empty.  message_id is unique; rows without one keep only their text.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for message_id, text in zip(batch["message_id"], batch["text"]):
                levels = split_levels(text)
                whole, paragraphs, every = zip(*(_keys(said, levels.get(depth + 1, "")) for depth, said in levels.items()))
                wanted = list(dict.fromkeys(chain(*whole[1:], *paragraphs[1:])))
                pieces = [{"level": level, "key": k} for level, keys in enumerate(every[1:]) for k in keys]
                rows.append((message_id, levels[0], whole[0], paragraphs[0], every[0], wanted, pieces))
            yield pd.DataFrame(rows, columns=["message_id", "text", "originals", "paragraphs", "held", "wanted", "pieces"])

    parsed = stored(
        messages.select(F.col("message_id").cast("long").alias("message_id"), "text")
        .mapInPandas(parse, "message_id long, text string, originals array<long>, paragraphs array<long>, held array<long>, "
                     "wanted array<long>, pieces array<struct<level: int, key: long>>"), "messages",
    )
    parents = (
        _nearest_originals(parsed.where("message_id IS NOT NULL")).groupBy("message_id")
        .agg(F.min_by("original", "rank").alias("parent_id"))
    )
    moving = stored(
        parsed.select("message_id").where("message_id IS NOT NULL").distinct().join(parents, "message_id", "left")
        .select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("up"),
                F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"),
                F.col("parent_id").isNotNull().alias("open")), "reply-links",
    )
    links = moving.where("NOT open")
    while not moving.where("open").isEmpty():
        # every round doubles how far a message sees; those that see the first one are done
        above = links.union(moving.where("open")).where("depth > 0").select(
            F.col("message_id").alias("above"), F.col("up").alias("higher"), F.col("depth").alias("more")
        )
        moving = stored(
            moving.where("open").join(above, F.col("up") == F.col("above"), "left").select(
                "message_id", "parent_id", F.coalesce("higher", "up").alias("up"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("open"),
            ), "reply-links",
        )
        links = links.union(moving.where("NOT open"))
    return parsed.select("message_id", "text").join(links, "message_id", "left").select(
        "message_id", F.col("up").alias("conversation_id"), "parent_id", "depth", "text"
    )
