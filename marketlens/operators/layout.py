"""Table layouts that make later reads cheap, and reports about stored tables.

A Spark user gets the effect of a database's indexes and partitions by rewriting tables:

* :func:`partition_by_year` writes a copy partitioned by a year label, and
  :func:`partition_scan` reads a time range touching only the partitions that can hold it.
* :func:`cluster_by_time` range-partitions and sorts by time and adds a ``date`` companion
  column: Parquet row-group statistics on a ``date`` column let a range filter skip files,
  which statistics on ``timestamp_ntz`` columns do not.
* :func:`cluster_by_key` range-sorts by a lookup key and writes a Parquet bloom filter for it.
* :func:`bucket_tables` stores tables bucketed and sorted on a join key, so joins between
  them need no exchange.
* :func:`compact` rewrites many small files into files near a target size.

Scan figures are measured from Spark's own scan metrics (rows output by the file scan after
row-group skipping), never estimated.
"""

from __future__ import annotations

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import pretty_size
from marketlens.operators.ranking import SortKey, add_positions
from marketlens.sources import fs
from marketlens.session import run_dir, shared_dir

YEARS = (2016, 2017, 2018, 2019)
DEFAULT_PARTITION = "orders_default"


def year_label(ts: str, years=YEARS, prefix: str = "orders_") -> F.Column:
    """``orders_YYYY`` for ``[YYYY-01-01, (YYYY+1)-01-01)`` within ``years``, else the
    default label (NULL and out-of-range times)."""
    c = F.col(ts)
    expr = None
    for y in years:
        lo = F.lit(f"{y}-01-01 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{y + 1}-01-01 00:00:00").cast("timestamp_ntz")
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, f"{prefix}{y}") if expr is None else expr.when(cond, f"{prefix}{y}")
    return expr.otherwise(f"{prefix}default")


#: Marks a partitioned copy of which every partition was written.
FINISHED = "_finished"


def partition_labels(years=YEARS, prefix: str = "orders_") -> list[str]:
    return [f"{prefix}{y}" for y in years] + [f"{prefix}default"]


def partition_by_year(
    df: DataFrame, ts: str, path: str, years=YEARS, label_col: str = "partition"
) -> DataFrame:
    """Append every row of ``df`` (repeats included) to a table at ``path`` partitioned by
    the year label of ``ts``; every declared partition exists, even when empty.  Returns the
    stored table read back."""
    labelled = df.withColumn(label_col, year_label(ts, years))
    labelled.write.mode("append").partitionBy(label_col).parquet(path)
    present = set(fs.list_names(df.sparkSession, path))
    for label in partition_labels(years):
        if f"{label_col}={label}" not in present:
            df.limit(0).write.mode("append").parquet(f"{path}/{label_col}={label}")
    if FINISHED not in present:
        fs.touch(df.sparkSession, f"{path}/{FINISHED}")
    return df.sparkSession.read.schema(labelled.schema).parquet(path)


def partition_scan(
    spark: SparkSession,
    path: str,
    schema: str,
    ts: str,
    lo: str,
    hi: str,
    years=YEARS,
    label_col: str = "partition",
) -> DataFrame:
    """Rows of the year-partitioned table with ``lo <= ts < hi``.  Only partitions whose
    years overlap the range are read; the default partition only when the range reaches
    outside the declared years."""
    lo_t, hi_t = datetime.fromisoformat(lo), datetime.fromisoformat(hi)
    labels = [
        f"orders_{y}" for y in years if lo_t < datetime(y + 1, 1, 1) and hi_t > datetime(y, 1, 1)
    ]
    if lo_t < datetime(min(years), 1, 1) or hi_t > datetime(max(years) + 1, 1, 1):
        labels.append(DEFAULT_PARTITION)
    t = spark.read.schema(f"{schema}, {label_col} string").parquet(path)
    c = F.col(ts)
    rows = t.where(
        F.col(label_col).isin(labels)
        & (c >= F.lit(lo).cast("timestamp_ntz"))
        & (c < F.lit(hi).cast("timestamp_ntz"))
    )
    return rows.drop(label_col)


def partition_report(spark: SparkSession, path: str, years=YEARS, label_col: str = "partition") -> DataFrame:
    """Rows and stored bytes per declared partition, empty partitions included.  Rows are
    counted by a scan of the partition column alone; sizes come from the file listing."""
    sizes = {}
    for label in partition_labels(years):
        sizes[label] = sum(b for _, b in fs.data_files(spark, f"{path}/{label_col}={label}"))
    counts = spark.read.parquet(path).groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    declared = spark.createDataFrame(
        [(k, v) for k, v in sizes.items()], f"{label_col} string, size_bytes bigint"
    )
    return (
        declared.join(counts, label_col, "left")
        .select(
            F.col(label_col).alias("partition"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            "size_bytes",
            pretty_size(F.col("size_bytes")).alias("size_pretty"),
        )
        .orderBy("partition")
    )


def rows_scanned(df: DataFrame) -> int:
    """Run ``df`` and return the rows its file scans produced after file and row-group
    skipping (Spark's ``numOutputRows`` scan metric)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    plan = execution.executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    total = 0
    leaves = plan.collectLeaves()
    for i in range(leaves.size()):
        node = leaves.apply(i)
        metric = node.metrics().get("numOutputRows")
        if "Scan" in node.nodeName() and metric.isDefined():
            total += int(metric.get().value())
    return total


def _files_for(rows: int, rows_per_file: int, minimum: int) -> int:
    return max(minimum, math.ceil(rows / rows_per_file))


def _spread(df: DataFrame) -> F.Column:
    """Last range key: lets rows that agree on the others go to different files."""
    return F.xxhash64(*df.columns)


def cluster_by_time(
    df: DataFrame, ts: str, path: str, date_col: str = "purchase_date",
    rows_per_file: int = 1_000_000, min_files: int = 16,
) -> DataFrame:
    """Rewrite ``df`` range-partitioned and sorted by ``ts`` with a ``date`` companion
    column, so a time-range read (filtering the date column too) skips most files.  Rows of one
    time, such as those without any, may span several files."""
    n = df.count()
    out = df.withColumn(date_col, F.col(ts).cast("date"))
    (
        out.repartitionByRange(_files_for(n, rows_per_file, min_files), date_col, ts, _spread(df))
        .sortWithinPartitions(date_col, ts)
        .write.mode("error")
        .parquet(path)
    )
    return df.sparkSession.read.schema(out.schema).parquet(path)


def cluster_by_key(
    df: DataFrame, key: str, path: str, rows_per_file: int = 1_000_000, min_files: int = 16
) -> DataFrame:
    """Rewrite ``df`` range-sorted by ``key`` with a Parquet bloom filter on it, so a point
    lookup reads few files and row groups.  Rows of a busy key may span several files."""
    n = df.count()
    (
        df.repartitionByRange(_files_for(n, rows_per_file, min_files), key, _spread(df))
        .sortWithinPartitions(key)
        .write.mode("error")
        .option(f"parquet.bloom.filter.enabled#{key}", "true")
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_tables(
    tables: dict[str, DataFrame], key: str, buckets: int, root: str, suffix: str
) -> dict[str, DataFrame]:
    """Store each table bucketed and sorted on ``key`` with the same bucket count, as
    external catalog tables under ``root``; returns the stored tables."""
    out = {}
    for name, df in tables.items():
        table = f"{name}_by_{key}_{suffix}"
        (
            df.repartition(buckets, key).write.mode("error")  # one file per bucket
            .bucketBy(buckets, key)
            .sortBy(key)
            .option("path", f"{root}/{name}")
            .saveAsTable(table)
        )
        out[name] = df.sparkSession.table(table)
    return out


def filtered_copy(df: DataFrame, path: str, order: list[SortKey], tiebreak: str) -> DataFrame:
    """Store ``df`` in the given order with a 1-based ``position`` column.

    Positions come from the distributed ranking operator, with a row id added once (and
    checkpointed, so it is stable) to break ties between repeated rows."""
    shared_dir(df.sparkSession)
    with_id = df.withColumn("__rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ranked = add_positions(with_id, order + [SortKey(tiebreak)], "__rid", pos_col="position")
    ranked = ranked.withColumn("position", (F.col("position") + 1).cast("bigint")).drop("__rid")
    ranked.orderBy("position").write.mode("error").parquet(path)
    return df.sparkSession.read.schema(ranked.schema).parquet(path)


def table_stats(spark: SparkSession, path: str) -> dict:
    """Rows, data files and bytes of a stored table."""
    files = fs.data_files(spark, path)
    rows = spark.read.parquet(path).count() if files else 0
    return {"rows": rows, "files": len(files), "size_bytes": sum(b for _, b in files)}


def compact(
    spark: SparkSession, path: str, out: str, target_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Rewrite the table at ``path`` into files near ``target_bytes`` at ``out`` and report
    ``stage, rows, files, size_bytes, size_pretty`` before and after.

    The input is left in place; the new copy is verified (same row count) before it is
    reported.  Large files compress better than the fragments, so their number follows from a
    trial file of about the target size, written from an even share of the rows."""
    before, table = table_stats(spark, path), spark.read.parquet(path)
    n = max(1, math.ceil(before["size_bytes"] / target_bytes))
    if n > 1:
        trial = f"{run_dir(spark, 'compact-trial')}/share"
        share = F.pmod(F.xxhash64(*table.columns), F.lit(n)) == 0
        table.where(share).repartition(1).write.parquet(trial)
        written = table_stats(spark, trial)
        full_size = written["size_bytes"] * before["rows"] / max(written["rows"], 1)
        # files of 0.6 to 0.9 targets, or one of up to 1.2: no task takes in much more than a file of target size
        n = max(1, math.floor(full_size / (0.6 * target_bytes)))
    table.repartition(n).write.mode("error").parquet(out)
    after = table_stats(spark, out)
    if after["rows"] != before["rows"]:
        raise RuntimeError(f"compacted copy has {after['rows']} rows, input {before['rows']}")
    rows = [("before", before["rows"], before["files"], before["size_bytes"]),
            ("after", after["rows"], after["files"], after["size_bytes"])]
    df = spark.createDataFrame(rows, "stage string, rows bigint, files bigint, size_bytes bigint")
    return df.withColumn("size_pretty", pretty_size(F.col("size_bytes")))


def column_profile(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Per column of the table at ``path``: NULL count, exact distinct count, and minimum
    and maximum in the column's own type order, shown as text.

    The table is registered in the catalog as ``table_name``, a new name, and ``ANALYZE TABLE ... FOR ALL COLUMNS`` refreshes
    the planner's statistics.  The returned profile is exact: each column is read by itself and its
    values are counted, so no row is multiplied by the number of columns."""
    spark.catalog.createTable(table_name, path=path, source="parquet")
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    df = spark.table(table_name)
    profiles = []
    for name in df.columns:
        values = df.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        profiles.append(values.agg(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        ))
    return reduce(DataFrame.unionAll, profiles)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LABEL_SQL = (
    "CASE "
    + " ".join(
        f"WHEN purchase_timestamp >= TIMESTAMP '{y}-01-01' AND purchase_timestamp < TIMESTAMP '{y + 1}-01-01' "
        f"THEN 'orders_{y}'"
        for y in YEARS
    )
    + " ELSE 'orders_default' END"
)

PARTITION_ORDERS_BY_YEAR_SQL = f"SELECT *, {_LABEL_SQL} AS partition FROM shop_orders"

PARTITIONED_RANGE_SCAN_SQL = """
SELECT * FROM shop_orders
WHERE purchase_timestamp >= TIMESTAMP '2017-11-01' AND purchase_timestamp < TIMESTAMP '2017-12-01'
"""

CLUSTER_ORDERS_BY_TIME_SQL = (
    "SELECT *, CAST(purchase_timestamp AS DATE) AS purchase_date FROM shop_orders"
)

CLUSTER_BY_LOOKUP_KEY_SQL = """
SELECT 'customers' AS source_table, customer_id, customer_unique_id, zip_code_prefix, city, state,
       CAST(NULL AS VARCHAR) AS latitude, CAST(NULL AS VARCHAR) AS longitude FROM customers
UNION ALL
SELECT 'geolocation', NULL, NULL, zip_code_prefix, city, state,
       CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR) FROM geolocation
"""

BUCKET_FOR_JOIN_SQL = """
SELECT o.order_id, o.status, o.purchase_timestamp, i.order_item_id, i.product_id, i.seller_id,
       i.price, i.freight_value
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
"""

UNDELIVERED_ORDERS_COPY_SQL = """
SELECT order_id, customer_id, status, purchase_timestamp,
       CAST(row_number() OVER (ORDER BY purchase_timestamp DESC NULLS FIRST, order_id) AS BIGINT)
         AS position
FROM shop_orders WHERE status <> 'delivered'
"""

PARTITION_REPORT_ROWS_SQL = f"""
SELECT l.partition, CAST(count(o.partition) AS BIGINT) AS rows
FROM (VALUES {", ".join(f"('{x}')" for x in partition_labels())}) l(partition)
LEFT JOIN (SELECT {_LABEL_SQL} AS partition FROM shop_orders) o ON l.partition = o.partition
GROUP BY 1
"""
