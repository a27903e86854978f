"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash.  A source's target becomes whole repetitions of the source plus
a remainder, and the remainder takes the documents whose hash lies below a threshold.  The
threshold is found from histograms: words are summed by source and by the hash's leading bits, the
bucket in which the running sum passes the remainder is split by the next bits, and so on until
one document is left in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored

#: Hashes have 60 bits; each histogram splits a bucket by ten of them.
HASH_BITS, STEP_BITS = 60, 10


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(doc_id: Column) -> Column:
    """A document's fixed place in [0, 2^60), by which thresholds select it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt to the sources by weight.

    Sources take ``weights`` in turn, by code point, NULL last.  No target exceeds ``most_repeats``
    times its source; what is over is dealt to the others by weight.  Equivalently every target is
    the smaller of its limit and weight x level, for one level, which the running sums give.
    The windows see one row per source, never documents.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1)
    per = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    by_level = Window.orderBy("full_at", "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    words = F.sum("source_size").over(everything) * F.lit(float(min(share, most_repeats)))
    left = words - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = per.withColumn("level", left / weights_left)
    fits = F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.struct("full_at", "level"))
    return levels.withColumn("one_level", F.min(fits).over(everything)["level"]).select(
        "source", "source_size",
        F.coalesce(F.least("most", F.col("weight") * F.col("one_level")), "most").alias("target"),
    )


def plan_mix(docs: DataFrame, weights: list[float], share: float, most_repeats: float) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes (doc_id, source, size, place) and, per source, (source, source_size,
    target, whole, below): take each document ``whole`` times, and once more if place < below."""
    sizes = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                    word_count(F.col("text")).alias("size"), place(F.col("doc_id").cast("long")).alias("place")),
        "document-sizes",
    )
    targets = source_targets(sizes, weights, share, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    state = stored(
        targets.withColumn("whole", whole.cast("long"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumn("below", F.lit(0).cast("long")).withColumn("open", F.lit(True)), "mix-thresholds",
    )
    named = lambda df: df.withColumn("key", F.struct(F.col("source").isNull(), F.coalesce("source", F.lit(""))))
    for bits in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        width = F.lit(1 << bits).cast("long")
        span = F.lit(1 << (bits + STEP_BITS)).cast("long")
        inside = named(sizes).join(named(state).where("open").select("key", "below", "rest"), "key")
        buckets = (
            inside.where((F.col("place") >= F.col("below")) & (F.col("place") - F.col("below") < span))
            .groupBy("key", "rest", F.shiftright("place", bits).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
        )
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))  # at most 1,024 rows
        passing = (
            buckets.withColumn("upto", upto).where(F.col("upto") > F.col("rest"))
            .groupBy("key").agg(F.min_by(F.struct("bucket", "words", "n", "upto"), "bucket").alias("at"))
        )
        start = F.col("at.bucket") * width
        rest = F.col("rest") - (F.col("at.upto") - F.col("at.words"))
        last = (F.col("at.n") == 1) | F.lit(bits == 0)
        nearer = last & (F.col("at.words") - rest < rest)  # the last document comes in if that is nearer
        held = named(state).join(passing, "key", "left")
        moved = F.col("open") & F.col("at").isNotNull()
        state = stored(held.select(
            "source", "source_size", "target", "whole",
            F.when(moved, rest).otherwise(F.col("rest")).alias("rest"),
            F.when(moved, F.when(nearer, start + width).otherwise(start))
            .when(F.col("open"), F.col("below") + span).otherwise(F.col("below")).alias("below"),
            (moved & ~last).alias("open"),
        ), "mix-thresholds")
        if state.where("open").isEmpty():
            break
    return sizes, state.drop("rest", "open")


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row of ``docs`` (doc_id, source, text).

    taken is the number of words that the mix takes from the document, repeats counted.  Runs
    agree, as places come from doc_id alone; rows without one share a place.  A source without
    words has target 0.  An empty table gives an empty result.
    """
    sizes, sources = plan_mix(docs, weights, share, most_repeats)
    times = F.col("whole") + F.when(F.col("place") < F.col("below"), 1).otherwise(0)
    return sizes.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken")
    )


def mixed(docs: DataFrame, weights: list[float], share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken."""
    _, sources = plan_mix(docs, weights, share, most_repeats)
    sources = sources.select(F.col("source").alias("__source"), "whole", "below")
    times = F.col("whole") + F.when(place(F.col("doc_id").cast("long")) < F.col("below"), 1).otherwise(0)
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), F.col("source").cast("string").alias("source"))
    return (
        rows.join(sources, F.expr("source <=> __source"))
        .select("doc", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("doc.*")
    )
