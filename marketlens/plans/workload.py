"""Workload analytics over a database server's statement log and session samples.

``query_log`` has one row per statement execution; a log line repeated by the shipper repeats
the whole row, so ``entry_id`` identifies a line.  ``session_log`` has one row per session per
sample of the server's activity view; ``(server_id, sample_ts)`` is a sample and
``(server_id, sample_ts, pid)`` identifies a row.  ``sample_ts`` plays the role of "now", so
results are reproducible.

Per-statement totals aggregate with partial (map-side) aggregation, so a statement text that
carries a tenth of all lines costs no more than any other.  Top-k lists finish with a
distributed top-k; grand totals are one-row aggregates joined to each row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exprs import elapsed_seconds, half_up_ratio, not_like
from marketlens.plans.sqltext import sql_ratio
from marketlens.session import shared_dir

SESSION_KEY = ["server_id", "sample_ts", "pid"]
SAMPLE = ["server_id", "sample_ts"]


def dedupe_query_log(query_log: DataFrame) -> DataFrame:
    """One row per log line (``entry_id``); late lines are kept.

    Lines are dealt out first: few repeat, so sorting what each task reads would only take memory."""
    return query_log.repartition("entry_id").dropDuplicates(["entry_id"])


DEDUPE_QUERY_LOG_SQL = "SELECT DISTINCT * FROM query_log"


def dedupe_sessions(session_log: DataFrame) -> DataFrame:
    """One row per (server_id, sample_ts, pid)."""
    return session_log.dropDuplicates(SESSION_KEY)


def statement_stats(query_log: DataFrame) -> DataFrame:
    """Per statement text (exact): calls, total/mean/population-stddev execution time, rows
    and block counters."""
    d = dedupe_query_log(query_log)
    return d.groupBy("query").agg(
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


STATEMENT_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM query_log)
SELECT query, CAST(count(*) AS BIGINT) AS calls,
       CAST(sum(exec_time_ms) AS DECIMAL(28,3)) AS total_exec_time,
       CAST(sum(exec_time_ms) AS DOUBLE) / count(*) AS mean_exec_time,
       stddev_pop(CAST(exec_time_ms AS DOUBLE)) AS stddev_exec_time,
       CAST(sum(n_rows) AS BIGINT) AS rows,
       CAST(sum(shared_blks_hit) AS BIGINT) AS shared_blks_hit,
       CAST(sum(shared_blks_read) AS BIGINT) AS shared_blks_read,
       CAST(sum(shared_blks_dirtied) AS BIGINT) AS shared_blks_dirtied,
       CAST(sum(temp_blks_written) AS BIGINT) AS temp_blks_written
FROM d GROUP BY query
"""

_STATS_CTE = "st AS (" + STATEMENT_STATS_SQL.strip().replace(
    "WITH d AS (SELECT DISTINCT * FROM query_log)", ""
) + ")"
_STATS_WITH = "WITH d AS (SELECT DISTINCT * FROM query_log), " + _STATS_CTE


def _preview(c: str = "query") -> F.Column:
    return F.substring(F.col(c), 1, 80).alias("query_preview")


def slowest_queries(stats: DataFrame, limit: int | None = 10, min_calls: int = 5) -> DataFrame:
    """Statements with the highest mean time, leaving out monitoring statements (text like
    ``%pg_stat%``, ``_`` a wildcard) and those called ``min_calls`` times or fewer.  The share
    is of the total over the statements kept, which are stored once for both uses."""
    shared_dir(stats.sparkSession)
    kept = stats.where((F.col("calls") > min_calls) & not_like(F.col("query"), "%pg_stat%")).checkpoint(eager=True)
    grand = kept.agg(F.sum("total_exec_time").alias("grand"))
    out = kept.crossJoin(grand).select(
        _preview(),
        F.col("calls").cast("bigint").alias("calls"),
        half_up_ratio(F.col("total_exec_time"), F.col("calls"), 2, scale=3).alias("avg_ms"),
        F.round("total_exec_time", 2).cast("decimal(28,2)").alias("total_ms"),
        F.expr("rows div calls").cast("bigint").alias("avg_rows"),
        half_up_ratio(F.col("total_exec_time") * 100, F.col("grand"), 2, scale=3, precision=10).alias(
            "pct_total_time"
        ),
        "query",
    ).orderBy(F.desc("avg_ms"), "query")
    out = out.limit(limit) if limit is not None else out
    return out.drop("query")


SLOWEST_QUERIES_SQL = f"""
{_STATS_WITH},
k AS (SELECT * FROM st WHERE calls > 5 AND query NOT LIKE '%pg_stat%')
SELECT left(query, 80) AS query_preview, calls,
       {sql_ratio("total_exec_time", "calls", 2, scale=3)} AS avg_ms,
       CAST(round(total_exec_time, 2) AS DECIMAL(28,2)) AS total_ms,
       CAST(rows // calls AS BIGINT) AS avg_rows,
       {sql_ratio("100 * total_exec_time", "sum(total_exec_time) OVER ()", 2, scale=3, precision=10)}
         AS pct_total_time
FROM k ORDER BY avg_ms DESC, query LIMIT 10
"""


def most_called_queries(stats: DataFrame, limit: int | None = 10, min_calls: int = 10) -> DataFrame:
    """Most frequently executed statements with time totals and spread."""
    out = stats.where(F.col("calls") > min_calls).select(
        _preview(),
        F.col("calls").cast("bigint").alias("calls"),
        F.round("total_exec_time", 2).cast("decimal(28,2)").alias("total_ms"),
        half_up_ratio(F.col("total_exec_time"), F.col("calls"), 2, scale=3).alias("avg_ms"),
        F.round(F.col("stddev_exec_time").cast("decimal(38,10)"), 2).cast("decimal(20,2)").alias(
            "stddev_ms"
        ),
        "query",
    ).orderBy(F.desc("calls"), "query")
    out = out.limit(limit) if limit is not None else out
    return out.drop("query")


MOST_CALLED_QUERIES_SQL = f"""
{_STATS_WITH}
SELECT left(query, 80) AS query_preview, calls,
       CAST(round(total_exec_time, 2) AS DECIMAL(28,2)) AS total_ms,
       {sql_ratio("total_exec_time", "calls", 2, scale=3)} AS avg_ms,
       CAST(round(CAST(stddev_exec_time AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) AS stddev_ms
FROM st WHERE calls > 10 ORDER BY calls DESC, query LIMIT 10
"""


def io_heavy_queries(stats: DataFrame, limit: int | None = 10, min_calls: int = 5) -> DataFrame:
    """Statements reading the most blocks from disk, with their cache hit ratio."""
    hit, read = F.col("shared_blks_hit"), F.col("shared_blks_read")
    out = stats.where((F.col("calls") > min_calls) & (hit + read > 0)).select(
        _preview(),
        F.col("calls").cast("bigint").alias("calls"),
        "shared_blks_hit",
        "shared_blks_read",
        half_up_ratio(hit * 100, hit + read, 1, scale=0, precision=10).alias("cache_hit_pct"),
        "shared_blks_dirtied",
        "temp_blks_written",
        "query",
    ).orderBy(F.desc("shared_blks_read"), "query")
    out = out.limit(limit) if limit is not None else out
    return out.drop("query")


IO_HEAVY_QUERIES_SQL = f"""
{_STATS_WITH}
SELECT left(query, 80) AS query_preview, calls, shared_blks_hit, shared_blks_read,
       {sql_ratio("100 * shared_blks_hit", "shared_blks_hit + shared_blks_read", 1, scale=0, precision=10)}
         AS cache_hit_pct,
       shared_blks_dirtied, temp_blks_written
FROM st WHERE calls > 5 AND shared_blks_hit + shared_blks_read > 0
ORDER BY shared_blks_read DESC, query LIMIT 10
"""


def cache_hit_ratio(query_log: DataFrame) -> DataFrame:
    """Buffer-cache hit ratio per table (``relname``) and per database (``datname``), both from one
    pass over the log."""
    sums = dedupe_query_log(query_log).groupingSets([["relname"], ["datname"]], "relname", "datname").agg(
        F.grouping("relname").alias("per_database"),
        F.sum("shared_blks_read").alias("disk_reads"),
        F.sum("shared_blks_hit").alias("cache_hits"),
    )
    return sums.withColumn("name", F.coalesce("relname", "datname")).where(F.col("name").isNotNull()).select(
        F.when(F.col("per_database") == 1, "database").otherwise("table").alias("level"),
        "name",
        "disk_reads",
        "cache_hits",
        half_up_ratio(
            F.col("cache_hits") * 100, F.col("cache_hits") + F.col("disk_reads"), 2, scale=0, precision=10
        ).alias("cache_hit_pct"),
    )


CACHE_HIT_RATIO_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM query_log),
g AS (SELECT 'table' AS level, relname AS name, sum(shared_blks_read) AS disk_reads,
             sum(shared_blks_hit) AS cache_hits FROM d WHERE relname IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'database', datname, sum(shared_blks_read), sum(shared_blks_hit)
      FROM d WHERE datname IS NOT NULL GROUP BY 2)
SELECT level, name, CAST(disk_reads AS BIGINT) AS disk_reads,
       CAST(cache_hits AS BIGINT) AS cache_hits,
       {sql_ratio("100 * cache_hits", "cache_hits + disk_reads", 2, scale=0, precision=10)}
         AS cache_hit_pct
FROM g
"""


def statement_regressions(query_log: DataFrame, min_calls: int = 5) -> DataFrame:
    """Statements with a higher mean time in the latest seven days of the log than in the seven
    days before, called more than ``min_calls`` times in each.

    The end of the log is found first, so that older lines are filtered before any shuffle."""
    end = query_log.agg(F.max("ts").cast("string")).first()[0]
    back = lambda days: F.lit(end).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS")
    lines = (
        query_log.select("entry_id", "ts", "query", "exec_time_ms")
        .where((F.col("ts") > back(14)) & (F.col("ts") <= back(0))).dropDuplicates(["entry_id"])
    )
    latest = F.col("ts") > back(7)
    sums = lines.groupBy("query").agg(
        F.count_if(~latest).alias("calls_before"), F.count_if(latest).alias("calls_after"),
        F.sum(F.when(~latest, F.col("exec_time_ms"))).alias("before"),
        F.sum(F.when(latest, F.col("exec_time_ms"))).alias("after"),
    ).where((F.col("calls_before") > min_calls) & (F.col("calls_after") > min_calls))
    # means compare as cross products, which are exact
    new, old = F.col("after") * F.col("calls_before"), F.col("before") * F.col("calls_after")
    return sums.where(new > old).select(
        "query", "calls_before", "calls_after",
        half_up_ratio(F.col("before"), F.col("calls_before"), 2, scale=3).alias("avg_ms_before"),
        half_up_ratio(F.col("after"), F.col("calls_after"), 2, scale=3).alias("avg_ms_after"),
        half_up_ratio((new - old) * 100, old, 1, scale=3).alias("change_pct"),
    )


STATEMENT_REGRESSIONS_SQL = f"""
WITH e AS (SELECT max(ts) AS t FROM query_log),
d AS (SELECT DISTINCT entry_id, ts > t - INTERVAL 7 DAY AS late, query, exec_time_ms
      FROM query_log, e WHERE ts > t - INTERVAL 14 DAY),
s AS (SELECT query, count(*) FILTER (NOT late) AS cb, count(*) FILTER (late) AS ca,
             sum(exec_time_ms) FILTER (NOT late) AS b, sum(exec_time_ms) FILTER (late) AS a
      FROM d GROUP BY query)
SELECT query, cb AS calls_before, ca AS calls_after, {sql_ratio("b", "cb", 2, scale=3)} AS avg_ms_before,
       {sql_ratio("a", "ca", 2, scale=3)} AS avg_ms_after,
       {sql_ratio("100 * (a * cb - b * ca)", "b * ca", 1, scale=3)} AS change_pct
FROM s WHERE cb > 5 AND ca > 5 AND a * cb > b * ca
"""


def active_sessions(session_log: DataFrame) -> DataFrame:
    """Sessions whose state is set and not ``idle``, with how long their statement has run,
    longest first (unknown durations last)."""
    s = dedupe_sessions(session_log).where(F.col("state").isNotNull() & (F.col("state") != "idle"))
    duration = F.round(elapsed_seconds(F.col("sample_ts"), F.col("query_start")), 2)
    return s.select(
        "server_id",
        "sample_ts",
        "pid",
        "usename",
        "application_name",
        "state",
        duration.cast("decimal(20,2)").alias("duration_sec"),
        _preview(),
    ).orderBy(F.desc_nulls_last("duration_sec"), "server_id", "sample_ts", "pid")


_SESSIONS_CTE = "s AS (SELECT DISTINCT * FROM session_log)"
_EPOCH = "(epoch_us(sample_ts) - epoch_us(query_start))"

ACTIVE_SESSIONS_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT server_id, sample_ts, pid, usename, application_name, state,
       {sql_ratio(_EPOCH, "1000000", 2, scale=0)} AS duration_sec,
       left(query, 80) AS query_preview
FROM s WHERE state IS NOT NULL AND state <> 'idle'
ORDER BY duration_sec DESC NULLS LAST, server_id, sample_ts, pid
"""


def long_running_queries(session_log: DataFrame, seconds: float = 5) -> DataFrame:
    """Active statements that had run strictly longer than ``seconds`` when sampled."""
    elapsed = elapsed_seconds(F.col("sample_ts"), F.col("query_start"))
    s = dedupe_sessions(session_log).where(
        (F.col("state") == "active") & (elapsed > F.lit(Decimal(str(seconds))))
    )
    return s.select(
        "server_id",
        "sample_ts",
        "pid",
        "usename",
        "state",
        F.round(elapsed, 1).cast("decimal(20,1)").alias("duration_sec"),
        "wait_event_type",
        "wait_event",
        "query",
    )


LONG_RUNNING_QUERIES_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT server_id, sample_ts, pid, usename, state,
       {sql_ratio(_EPOCH, "1000000", 1, scale=0)} AS duration_sec,
       wait_event_type, wait_event, query
FROM s WHERE state = 'active' AND query_start < sample_ts - INTERVAL 5 SECOND
"""


def blocking_edges(session_log: DataFrame) -> DataFrame:
    """``(server_id, sample_ts, blocked_pid, blocking_pid)`` for every listed blocker that is
    present in the same sample; a pid listed twice gives one edge."""
    s = dedupe_sessions(session_log)
    listed = s.select(
        *SAMPLE,
        F.col("pid").alias("blocked_pid"),
        F.explode(F.array_distinct("blocking_pids")).alias("blocking_pid"),
    ).where(F.col("blocking_pid").isNotNull())
    present = s.select(*SAMPLE, F.col("pid").alias("blocking_pid"))
    return listed.join(present, [*SAMPLE, "blocking_pid"], "left_semi")


def blocking_pairs(session_log: DataFrame) -> DataFrame:
    """Each waiting session paired with each session directly blocking it in the same
    sample, with both statements' texts."""
    s = dedupe_sessions(session_log)
    blocked = s.select(
        *SAMPLE,
        F.col("pid").alias("blocked_pid"),
        F.col("query").alias("blocked_query"),
        F.explode(F.array_distinct("blocking_pids")).alias("blocking_pid"),
    ).where(F.col("blocking_pid").isNotNull())
    blocking = s.select(*SAMPLE, F.col("pid").alias("blocking_pid"), F.col("query").alias("blocking_query"))
    return blocked.join(blocking, [*SAMPLE, "blocking_pid"]).select(
        *SAMPLE, "blocked_pid", "blocked_query", "blocking_pid", "blocking_query"
    )


BLOCKING_PAIRS_SQL = f"""
WITH {_SESSIONS_CTE},
e AS (SELECT DISTINCT server_id, sample_ts, pid AS blocked_pid, query AS blocked_query,
             unnest(blocking_pids) AS blocking_pid FROM s)
SELECT e.server_id, e.sample_ts, e.blocked_pid, e.blocked_query, e.blocking_pid,
       b.query AS blocking_query
FROM e JOIN s b ON b.server_id = e.server_id AND b.sample_ts = e.sample_ts AND b.pid = e.blocking_pid
"""


def connection_usage(session_log: DataFrame, datname: str = "shop") -> DataFrame:
    """Sessions of one database by state at each sample, beside the server's limit (the
    largest ``max_connections`` reported in the sample)."""
    s = dedupe_sessions(session_log)
    mine = F.col("datname") == datname
    g = s.groupBy(*SAMPLE).agg(
        F.count_if(mine).alias("total_connections"),
        F.count_if(mine & (F.col("state") == "active")).alias("active"),
        F.count_if(mine & (F.col("state") == "idle")).alias("idle"),
        F.count_if(mine & (F.col("state") == "idle in transaction")).alias("idle_in_tx"),
        F.max("max_connections").alias("max_connections"),
    )
    return g.where(F.col("total_connections") > 0)


CONNECTION_USAGE_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT server_id, sample_ts,
       CAST(count(*) FILTER (WHERE datname = 'shop') AS BIGINT) AS total_connections,
       CAST(count(*) FILTER (WHERE datname = 'shop' AND state = 'active') AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE datname = 'shop' AND state = 'idle') AS BIGINT) AS idle,
       CAST(count(*) FILTER (WHERE datname = 'shop' AND state = 'idle in transaction') AS BIGINT)
         AS idle_in_tx,
       max(max_connections) AS max_connections
FROM s GROUP BY 1, 2 HAVING count(*) FILTER (WHERE datname = 'shop') > 0
"""

# Fixed thresholds of the daily health checks.
HEALTH_THRESHOLDS = {"cache_hit": Decimal("95"), "long_queries": Decimal("0"), "connections": Decimal("80")}
LONG_QUERY_SECONDS = 300


def health_report(
    query_log: DataFrame, session_log: DataFrame, thresholds: dict | None = None
) -> DataFrame:
    """Daily checks per server.

    * ``cache_hit``: ``100 * hits / (hits + reads)`` over the day's log lines; WARN below 95.
    * ``long_queries``: the largest number, in any sample of the day, of active sessions whose
      statement started more than five minutes before the sample (monitoring statements like
      ``%pg_stat_activity%`` left out); WARN above 0.
    * ``connections``: the largest ``100 * sessions / max_connections`` over the day's
      samples; WARN above 80.
    """
    th = {**HEALTH_THRESHOLDS, **(thresholds or {})}
    q = dedupe_query_log(query_log)
    cache = q.groupBy("server_id", F.col("ts").cast("date").alias("day")).agg(
        half_up_ratio(
            F.sum("shared_blks_hit") * 100,
            F.sum("shared_blks_hit") + F.sum("shared_blks_read"),
            2, scale=0,
        ).alias("value")
    ).withColumn("check", F.lit("cache_hit"))
    s = dedupe_sessions(session_log)
    long_running = (
        (F.col("state") == "active")
        & (elapsed_seconds(F.col("sample_ts"), F.col("query_start")) > LONG_QUERY_SECONDS)
        & not_like(F.col("query"), "%pg_stat_activity%")
    )
    per_sample = s.groupBy(*SAMPLE).agg(
        F.count_if(long_running).alias("long_n"),
        F.count(F.lit(1)).alias("sessions"),
        F.max("max_connections").alias("max_conn"),
    )
    day = F.col("sample_ts").cast("date").alias("day")
    sess = per_sample.groupBy("server_id", day).agg(
        F.max("long_n").cast("decimal(20,2)").alias("long_queries"),
        F.max(half_up_ratio(F.col("sessions") * 100, F.col("max_conn"), 2, scale=0)).alias(
            "connections"
        ),
    )
    longq = sess.select("server_id", "day", F.col("long_queries").alias("value"), F.lit("long_queries").alias("check"))
    conns = sess.select("server_id", "day", F.col("connections").alias("value"), F.lit("connections").alias("check"))
    allc = cache.unionByName(longq).unionByName(conns)
    threshold = (
        F.when(F.col("check") == "cache_hit", F.lit(th["cache_hit"]))
        .when(F.col("check") == "long_queries", F.lit(th["long_queries"]))
        .otherwise(F.lit(th["connections"]))
        .cast("decimal(10,2)")
    )
    warn = F.when(
        F.col("check") == "cache_hit", F.col("value") < F.col("threshold")
    ).otherwise(F.col("value") > F.col("threshold"))
    return allc.withColumn("threshold", threshold).select(
        "server_id",
        "day",
        "check",
        F.col("value").cast("decimal(20,2)").alias("value"),
        "threshold",
        F.when(F.coalesce(warn, F.lit(False)), "WARN").otherwise("OK").alias("status"),
    )


HEALTH_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM query_log), {_SESSIONS_CTE},
ps AS (SELECT server_id, sample_ts,
              count(*) FILTER (WHERE state = 'active'
                 AND query_start < sample_ts - INTERVAL 300 SECOND
                 AND query NOT LIKE '%pg_stat_activity%') AS long_n,
              count(*) AS sessions, max(max_connections) AS max_conn
       FROM s GROUP BY 1, 2),
v AS (SELECT server_id, CAST(ts AS DATE) AS day, 'cache_hit' AS "check",
             {sql_ratio("100 * sum(shared_blks_hit)", "sum(shared_blks_hit) + sum(shared_blks_read)", 2, scale=0)}
               AS value,
             95 AS threshold
      FROM d GROUP BY 1, 2
      UNION ALL
      SELECT server_id, CAST(sample_ts AS DATE), 'long_queries', max(long_n), 0
      FROM ps GROUP BY 1, 2
      UNION ALL
      SELECT server_id, CAST(sample_ts AS DATE), 'connections',
             max({sql_ratio("100 * sessions", "max_conn", 2, scale=0)}), 80
      FROM ps GROUP BY 1, 2)
SELECT server_id, day, "check", CAST(value AS DECIMAL(20,2)) AS value,
       CAST(threshold AS DECIMAL(10,2)) AS threshold,
       CASE WHEN "check" = 'cache_hit' AND value < threshold THEN 'WARN'
            WHEN "check" <> 'cache_hit' AND value > threshold THEN 'WARN' ELSE 'OK' END AS status
FROM v
"""


def statement_latency_percentiles(
    query_log: DataFrame, min_calls: int = 5, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 95th and 99th percentile execution time per statement.

    ``percentile_approx`` keeps a mergeable quantile summary per statement (partial
    aggregation), so a very hot statement needs no single large sort.  With ``accuracy`` A
    the returned value's rank is within ``n / A`` of the exact rank ``ceil(q n)``."""
    d = dedupe_query_log(query_log)
    g = d.groupBy("query").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("exec_time_ms", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return g.where(F.col("calls") > min_calls).select(
        "query",
        F.col("calls").cast("bigint").alias("calls"),
        F.col("p")[0].cast("decimal(18,3)").alias("p50_ms"),
        F.col("p")[1].cast("decimal(18,3)").alias("p95_ms"),
        F.col("p")[2].cast("decimal(18,3)").alias("p99_ms"),
    )


STATEMENT_LATENCY_PERCENTILES_SQL = """
WITH d AS (SELECT DISTINCT * FROM query_log),
r AS (SELECT query, exec_time_ms,
             row_number() OVER (PARTITION BY query ORDER BY exec_time_ms) AS rn,
             count(*) OVER (PARTITION BY query) AS n FROM d)
SELECT query, CAST(n AS BIGINT) AS calls,
       max(exec_time_ms) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50_ms,
       max(exec_time_ms) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95_ms,
       max(exec_time_ms) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99_ms
FROM r WHERE n > 5 GROUP BY query, n
"""
