"""Statement and session logs as streams.

* :func:`start_statement_stats` keeps per-statement totals current.
* :func:`start_hourly_workload` keeps per-server hourly counts, time and disk reads.
* :func:`start_long_running_alerts` raises one alert per long-running active statement.

Log lines can arrive twice and late (hours after their neighbours).  Repeats are removed by
streaming de-duplication on the line's key, whose state lives in the checkpoint, so a line
counts once across batches and restarts.  No watermark is set, so a late line is never
dropped: it updates the statement, or the hour of its own timestamp.  That keeps the
de-duplication state as large as the set of keys seen; on a cluster use the RocksDB state
store provider for it.

Each batch writes only the statements, hours or alerts that it changed, into its own folder
(:mod:`marketlens.sources.batches`), so the work of a batch follows its size and not the table's,
and a replayed batch changes nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.exprs import elapsed_seconds
from marketlens.sources.batches import read_batches, read_current, write_changes
from marketlens.sources.tables import schema


def _read(spark: SparkSession, table: str, source: str, file_filter: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema(table))
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_statement_stats(
    spark: SparkSession, source: str, results: str, checkpoint: str,
    file_filter: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Per-statement totals equal to the batch ``statement_stats`` over all lines so far."""
    lines = _read(spark, "query_log", source, file_filter, max_files_per_trigger).dropDuplicates(["entry_id"])
    stats = lines.groupBy("query").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("exec_time_ms").cast("decimal(28,3)").alias("total_exec_time"),
        (F.sum("exec_time_ms").cast("double") / F.count(F.lit(1))).alias("mean_exec_time"),
        F.stddev_pop(F.col("exec_time_ms").cast("double")).alias("stddev_exec_time"),
        F.sum("n_rows").alias("rows"),
        F.sum("shared_blks_hit").alias("shared_blks_hit"),
        F.sum("shared_blks_read").alias("shared_blks_read"),
        F.sum("shared_blks_dirtied").alias("shared_blks_dirtied"),
        F.sum("temp_blks_written").alias("temp_blks_written"),
    )
    return _start(stats, "update", write_changes(results), checkpoint, available_now)


def start_hourly_workload(
    spark: SparkSession, source: str, results: str, checkpoint: str,
    file_filter: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Per (server, hour): lines, total execution time and blocks read from disk."""
    lines = _read(spark, "query_log", source, file_filter, max_files_per_trigger).dropDuplicates(["entry_id"])
    hourly = lines.groupBy("server_id", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("exec_time_ms").cast("decimal(28,3)").alias("total_exec_ms"),
        F.sum("shared_blks_read").alias("blks_read"),
    )
    out = hourly.select("server_id", F.col("w.start").alias("hour"), "calls", "total_exec_ms", "blks_read")
    return _start(out, "update", write_changes(results), checkpoint, available_now)


def start_long_running_alerts(
    spark: SparkSession, source: str, alerts: str, checkpoint: str, seconds: float = 5,
    file_filter: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """One alert per (server, sample, pid) of an active statement running longer than
    ``seconds`` when sampled."""
    rows = _read(spark, "session_log", source, file_filter, max_files_per_trigger)
    elapsed = elapsed_seconds(F.col("sample_ts"), F.col("query_start"))
    hits = rows.where((F.col("state") == "active") & (elapsed > F.lit(Decimal(str(seconds)))))
    alerts_df = hits.dropDuplicates(["server_id", "sample_ts", "pid"]).select(
        "server_id", "sample_ts", "pid", "usename", "state",
        F.round(elapsed, 1).cast("decimal(20,1)").alias("duration_sec"),
        "wait_event_type", "wait_event", "query",
    )

    return _start(alerts_df, "append", write_changes(alerts), checkpoint, available_now)


def read_statement_stats(spark: SparkSession, results: str) -> DataFrame:
    """The current totals of every statement."""
    return read_current(spark, results, ["query"])


def read_hourly_workload(spark: SparkSession, results: str) -> DataFrame:
    """The current figures of every server and hour."""
    return read_current(spark, results, ["server_id", "hour"])


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts raised so far."""
    return read_batches(spark, alerts).drop("batch_id")


# Reference SQL (DuckDB) for the drained hourly table.
HOURLY_WORKLOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM query_log)
SELECT server_id, date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS calls,
       CAST(sum(exec_time_ms) AS DECIMAL(28,3)) AS total_exec_ms,
       CAST(sum(shared_blks_read) AS BIGINT) AS blks_read
FROM d GROUP BY 1, 2
"""
