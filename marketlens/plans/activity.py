"""What ran at the same time on the database servers: busiest moments, and who took a lock.

Both questions follow a server's log in time.  A server may carry a third of all lines, so its time
line is cut into slices that are followed side by side; one small row per slice tells the next ones
how things stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import elapsed_seconds
from marketlens.plans.workload import SAMPLE, dedupe_query_log, dedupe_sessions

EPOCH = "1970-01-01 00:00:00"
MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _micros(ts: Column | str) -> Column:
    """Microseconds from 1970 to a zone-less time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (elapsed_seconds(ts, F.lit(EPOCH).cast("timestamp_ntz")) * 1_000_000).cast("bigint")


def _time(micros: str) -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz") + F.col(micros) * F.expr("INTERVAL '0.000001' SECOND")


def _slice(at: str, length: int) -> Column:
    return F.col(at) - F.pmod(F.col(at), F.lit(length))


def peak_concurrency(query_log: DataFrame) -> DataFrame:
    """(server_id, hour, statements, peak, peak_at): per server and hour with a log line, its lines and
    the most statements that ran at one instant, with the first such instant.

    A statement runs from ``exec_time_ms`` before its line's time up to, but not at, that time;
    without a positive duration it never runs.  It counts in every hour that it reaches.
    """
    ran = (F.col("exec_time_ms") * 1000).cast("bigint")
    lines = dedupe_query_log(query_log.select("entry_id", "server_id", "ts", "exec_time_ms")).select(
        "server_id", _micros("ts").alias("end"), F.when(ran > 0, _micros("ts") - ran).alias("begin")
    ).dropna(subset=["server_id", "end"])
    # a line goes to the minute in which it ends, and to that in which it begins if that is another
    minutes = F.array_distinct(F.array(_slice("end", MINUTE), F.coalesce(_slice("begin", MINUTE), _slice("end", MINUTE))))
    dealt = lines.withColumn("slice", F.explode(minutes)).repartition("server_id", "slice")
    step = lambda at, change, ends: F.struct(F.col(at).alias("at"), change.alias("change"), F.lit(ends).alias("lines"))
    ended = F.when(F.col("begin").isNull(), 0).otherwise(-1)
    steps = dealt.select("server_id", "slice", F.inline(F.array(step("begin", F.lit(1), 0), step("end", ended, 1))))
    changes = steps.where(_slice("at", MINUTE) == F.col("slice")).groupBy("server_id", "slice", "at").agg(
        F.sum("change").alias("change"), F.sum("lines").alias("lines")
    )

    so_far = Window.partitionBy("server_id", "slice").orderBy("at")
    most = lambda running, at: F.struct(running.alias("peak"), (-at).alias("before"))
    slices = changes.withColumn("running", F.sum("change").over(so_far)).groupBy("server_id", "slice").agg(
        F.sum("change").alias("change"), F.sum("lines").alias("lines"), F.min("at").alias("first"),
        F.max(most(F.col("running"), F.col("at"))).alias("most"),
    )
    before = Window.partitionBy("server_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried, hour = F.col("carried"), _slice("slice", HOUR)
    # what still runs as an hour begins counts from its first instant on, until the first change
    at_start = F.when(F.col("first") > hour, most(carried, hour))
    peaks = slices.withColumn("carried", F.coalesce(F.sum("change").over(before), F.lit(0))).groupBy("server_id", hour.alias("hour")).agg(
        F.sum("lines").alias("statements"), F.min_by(at_start, "slice").alias("at_start"),
        F.max(most(F.col("most.peak") + carried, -F.col("most.before"))).alias("most"),
    )
    return peaks.where("statements > 0").withColumn("most", F.greatest("most", "at_start")).withColumn("at", -F.col("most.before")).select(
        "server_id", _time("hour").alias("hour"), "statements", F.col("most.peak").alias("peak"), _time("at").alias("peak_at")
    )


PEAK_CONCURRENCY_SQL = """
WITH d AS (SELECT DISTINCT entry_id, server_id, ts, exec_time_ms FROM query_log),
h AS (SELECT server_id, date_trunc('hour', ts) AS hour, count(*) AS statements FROM d GROUP BY ALL),
r AS (SELECT server_id, ts - to_microseconds(CAST(exec_time_ms * 1000 AS BIGINT)) AS s, ts AS e FROM d WHERE exec_time_ms > 0),
t AS (SELECT h.server_id, h.hour, r.s AS moment FROM h JOIN r
        ON r.server_id = h.server_id AND r.s >= h.hour AND r.s < h.hour + INTERVAL 1 HOUR
      UNION SELECT server_id, hour, hour FROM h),
n AS (SELECT t.server_id, t.hour, t.moment, count(r.s) AS running FROM t LEFT JOIN r
        ON r.server_id = t.server_id AND r.s <= t.moment AND r.e > t.moment GROUP BY ALL)
SELECT h.server_id, CAST(h.hour AS TIMESTAMP) AS hour, statements, running AS peak, CAST(moment AS TIMESTAMP) AS peak_at
FROM h JOIN n ON n.server_id = h.server_id AND n.hour = h.hour
QUALIFY row_number() OVER (PARTITION BY h.server_id, h.hour ORDER BY running DESC, moment) = 1
"""


def latest_before(asked: DataFrame, events: DataFrame, keys: list[str], length: int = HOUR) -> DataFrame:
    """For each distinct row of ``asked`` (keys, at) the last of ``events`` (keys, at, id) at or before
    it, of equal times the largest id: (keys, at, id), id NULL if there is none.

    ``at`` is a whole number and slices of ``length`` are searched apart from each other.
    """
    last = F.struct(F.col("at").alias("since"), "id")
    both = events.select(*keys, "at", "id", last.alias("event")).unionByName(
        asked.select(*keys, "at").distinct(), allowMissingColumns=True
    ).withColumn("slice", _slice("at", length))
    so_far = Window.partitionBy(*keys, "slice").orderBy("at", F.col("event").isNull(), "id")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys, "slice").agg(F.max("event").alias("event")).select(
        *keys, "slice", F.max("event").over(before).alias("carried")
    )
    found = both.withColumn("found", F.last("event", ignorenulls=True).over(so_far)).where("event IS NULL")
    return found.join(carried, [*keys, "slice"]).select(*keys, "at", F.coalesce("found", "carried")["id"].alias("id"))


def lock_suspects(session_log: DataFrame, query_log: DataFrame) -> DataFrame:
    """For each blocked session and each session that blocks it in the same sample, the last statement
    that changed data for the blocker's user and database before the blocked statement began.

    It is the likeliest holder of the lock.  The suspect is NULL if there is none, or if the blocked
    statement's start or the blocker's user or database is unknown.
    """
    sessions = dedupe_sessions(session_log)
    blocked = sessions.select(
        *SAMPLE, F.col("pid").alias("blocked_pid"), "query_start", F.explode(F.array_distinct("blocking_pids")).alias("blocking_pid")
    )
    blockers = sessions.select(*SAMPLE, F.col("pid").alias("blocking_pid"), "usename", "datname")
    pairs = blocked.join(blockers, [*SAMPLE, "blocking_pid"]).withColumn("at", _micros("query_start"))
    user = ["server_id", "usename", "datname"]
    changes = query_log.where("shared_blks_dirtied > 0").select(*user, _micros("ts").alias("at"), F.col("entry_id").alias("id"))
    found = latest_before(pairs.dropna(subset=[*user, "at"]), changes, user)
    lines = query_log.select(F.col("entry_id").alias("id"), F.col("ts").alias("suspect_ts"), F.col("query").alias("suspect_query"))
    # few lines are suspects, so the texts of the others are not moved
    suspects = found.join(lines.join(found.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "id")
    return pairs.join(suspects, [*user, "at"], "left").select(
        *SAMPLE, "blocked_pid", "blocking_pid", F.col("id").alias("suspect_entry_id"), "suspect_ts", "suspect_query"
    )


LOCK_SUSPECTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_log), d AS (SELECT DISTINCT * FROM query_log WHERE shared_blks_dirtied > 0),
p AS (SELECT b.server_id, b.sample_ts, b.pid AS blocked_pid, h.pid AS blocking_pid, b.query_start, h.usename, h.datname
      FROM s b JOIN s h ON h.server_id = b.server_id AND h.sample_ts = b.sample_ts AND list_contains(b.blocking_pids, h.pid))
SELECT p.server_id, p.sample_ts, blocked_pid, blocking_pid, entry_id AS suspect_entry_id, ts AS suspect_ts, d.query AS suspect_query
FROM p LEFT JOIN d ON d.server_id = p.server_id AND d.usename = p.usename AND d.datname = p.datname AND d.ts <= p.query_start
QUALIFY row_number() OVER (PARTITION BY p.server_id, p.sample_ts, blocked_pid, blocking_pid ORDER BY ts DESC NULLS LAST, entry_id DESC) = 1
"""
