"""Stored summaries: versioned copies that are published only after their key is checked.

Layout under a store root, per summary::

    <root>/<name>/v=<attempt>/               one folder per attempt (Parquet)
    <root>/<name>/_published/<k>.<attempt>   marker: that attempt is version k

The published version is the largest ``k`` with a marker.  A refresh writes a new attempt
beside the old ones, checks the key on the written copy, and only then creates its marker;
creating a file is atomic, so readers see either the old or the new version, never a mix.
Old versions stay in place for readers that opened them.  A refresh that fails or is stopped
leaves a folder without a marker, which is never read, and uses up no version number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import fs


def _published(spark: SparkSession, root: str, name: str) -> tuple[int, str] | None:
    """The published version of a summary and its attempt, or None."""
    marks = [n.split(".") for n in fs.list_names(spark, f"{root}/{name}/_published")]
    return max(((int(m[0]), m[1]) for m in marks if len(m) == 2 and m[0].isdigit()), default=None)


def published_version(spark: SparkSession, root: str, name: str) -> int | None:
    """The published version of a summary, or None."""
    found = _published(spark, root, name)
    return found and found[0]


def read_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published version of a summary; also registered as a temporary view ``name``."""
    found = _published(spark, root, name)
    if found is None:
        raise LookupError(f"summary {name} is not published")
    df = spark.read.parquet(f"{root}/{name}/v={found[1]}")
    df.createOrReplaceTempView(name)
    return df


def key_is_unique(df: DataFrame, key: list[str]) -> bool:
    """No non-NULL key value occurs twice (NULL keys never collide)."""
    nn = df.where(~reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])) if key else df
    return nn.groupBy(*key).count().where(F.col("count") > 1).isEmpty()


def _write_version(spark: SparkSession, root: str, name: str, df: DataFrame, key: list[str]) -> tuple[int, int, bool]:
    version, attempt = (published_version(spark, root, name) or 0) + 1, uuid.uuid4().hex
    path = f"{root}/{name}/v={attempt}"
    df.write.mode("error").parquet(path)
    stored = spark.read.parquet(path)
    ok = key_is_unique(stored, key)
    rows = stored.count()
    if ok:
        fs.touch(spark, f"{root}/{name}/_published/{version}.{attempt}")
    return version, rows, ok


def materialize(spark: SparkSession, root: str, name: str, compute: Callable[[], DataFrame], key: list[str]) -> tuple[int, bool]:
    """Store a summary unless one is already published.  Returns ``(rows_stored,
    published)``; a summary whose key repeats is not published and reports 0 rows."""
    if published_version(spark, root, name) is not None:
        return read_summary(spark, root, name).count(), True
    _, rows, ok = _write_version(spark, root, name, compute(), key)
    if ok:
        read_summary(spark, root, name)
    return (rows if ok else 0), ok


def refresh(spark: SparkSession, root: str, name: str, compute: Callable[[], DataFrame], key: list[str]) -> tuple[int, int, bool]:
    """Recompute a summary in full as a new version and publish it if its key holds.
    Returns ``(version, rows_stored, published)``; on failure the previous version stays
    published."""
    version, rows, ok = _write_version(spark, root, name, compute(), key)
    if published_version(spark, root, name) is not None:
        read_summary(spark, root, name)
    return version, rows, ok
