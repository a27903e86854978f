"""Cleaning steps shared by the reports.

The raw tables carry exact repeated rows and identifiers with trailing blanks.  The reports
count a repeated row once and compare identifiers without trailing blanks.

Exact repeats are removed by hash-partitioning rows on the (trimmed) join key first and then
collapsing equal rows: the partitioning satisfies both the de-duplication and the join or
aggregation on that key that follows, so the table is shuffled once instead of twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import ID_COLUMNS


def trim_ids(df: DataFrame, table: str) -> DataFrame:
    """Remove trailing blanks from the identifier columns of ``table`` present in ``df``."""
    cols = [c for c in ID_COLUMNS.get(table, ()) if c in df.columns]
    return df.withColumns({c: F.rtrim(c) for c in cols}) if cols else df


def unique_rows(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """Collapse exact repeated rows, then trim identifiers.

    With ``key``, rows are first hash-partitioned on the trimmed key, so a later join or
    aggregation on ``key`` needs no further exchange.
    """
    if key is None:
        return trim_ids(df.dropDuplicates(), table)
    raw = df.columns
    tmp = "__key"
    keyed = df.withColumn(tmp, F.rtrim(key)).repartition(tmp).dropDuplicates()
    out = trim_ids(keyed.drop(key), table).withColumnRenamed(tmp, key)
    return out.select(*raw)


def orders_view(orders: DataFrame, *cols: str, key: str = "order_id") -> DataFrame:
    """Distinct orders restricted to ``cols`` (``order_id`` is always kept), ids trimmed.

    An order id identifies its row: repeated order ids are exact copies.  Projecting before
    removing repeats is therefore the same as removing repeats of whole rows, and lets the
    scan read only the needed columns.
    """
    wanted = ["order_id"] + [c for c in cols if c != "order_id"]
    return unique_rows(orders.select(*wanted), "orders", key)


def items_view(items: DataFrame, *cols: str, key: str = "order_id") -> DataFrame:
    """Order items with exact repeated rows removed, ids trimmed, then restricted to ``cols``.

    Items carry no such promise as orders do (a pair (order_id, order_item_id) can repeat
    with other content), so repeats are removed over all columns before projecting.
    """
    out = unique_rows(items, "order_items", key)
    return out.select(*cols) if cols else out


def reviews_view(reviews: DataFrame, *cols: str, key: str = "order_id") -> DataFrame:
    """Distinct reviews restricted to ``cols``; (review_id, order_id) identifies a row."""
    wanted = ["review_id", "order_id"] + [c for c in cols if c not in ("review_id", "order_id")]
    return unique_rows(reviews.select(*wanted), "order_reviews", key)
