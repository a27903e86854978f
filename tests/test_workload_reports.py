"""Statement and session reports on small logs.  All lines and sessions are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from marketlens.plans import activity, workload
from marketlens.sources.tables import schema

T = datetime(2019, 10, 1, 12, 0)


@pytest.fixture(scope="module")
def query_log(spark):
    def lines(query, times, relname=None, server="s1", **counters):
        blocks = [counters.get(name, 0) for name in ("hit", "read", "dirtied", "temp")]
        return [(query, D(ms), n_rows, relname, server, blocks) for ms, n_rows in times]

    found = [
        *lines("select a", [("1.005", 1)] * 5 + [("1.005", 2)], "orders", hit=9, read=1, dirtied=1),
        *lines("select b", [("2", 0), ("4", 0)] * 6),
        *lines("select c", [("500", 1)] * 5, "items", server="s3"),
        *lines("read pgastats", [("100", 1)] * 6, read=2, temp=3),
    ]
    rows = [
        (i, T, server, "shop", "u", query, relname, ms, n_rows, *blocks)
        for i, (query, ms, n_rows, relname, server, blocks) in enumerate(found)
    ]
    return spark.createDataFrame([*rows, rows[0]], schema("query_log"))


@pytest.fixture(scope="module")
def session_log(spark):
    def session(server, pid, datname, state, seconds, query="select 1", limit=7):
        start = None if seconds is None else T - timedelta(seconds=seconds)
        return (T, server, pid, datname, "u", "app", state, start, query, None, None, [], limit)

    rows = [
        session("s1", 1, "shop", "active", 5),
        session("s1", 2, "shop", "active", 5.05),
        session("s1", 3, "shop", "idle", 900),
        session("s1", 4, "shop", "idle in transaction", None),
        session("s1", 5, "shop", "idle in transaction (aborted)", -1),
        session("s1", 6, "other", None, 900, limit=10),
        session("s1", 7, "other", "active", 301, "select * from pg_stat_activity"),
        session("s2", 1, "other", "active", 300, limit=2),
        session("s2", 2, "other", "active", 301, limit=2),
    ]
    return spark.createDataFrame([*rows, rows[0]], schema("session_log"))


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_slowest_queries(query_log):
    assert rows(workload.slowest_queries(workload.statement_stats(query_log))) == [
        ("select b", 12, D("3.00"), D("36.00"), 0, D("85.65")),
        ("select a", 6, D("1.01"), D("6.03"), 1, D("14.35")),
    ]


def test_most_called_queries(query_log):
    got = rows(workload.most_called_queries(workload.statement_stats(query_log)))
    assert got == [("select b", 12, D("36.00"), D("3.00"), D("1.00"))]


def test_io_heavy_queries(query_log):
    assert rows(workload.io_heavy_queries(workload.statement_stats(query_log))) == [
        ("read pgastats", 6, 0, 12, D("0.0"), 0, 18),
        ("select a", 6, 54, 6, D("90.0"), 6, 0),
    ]


def test_cache_hit_ratio(query_log):
    assert set(rows(workload.cache_hit_ratio(query_log))) == {
        ("table", "orders", 6, 54, D("90.00")),
        ("table", "items", 0, 0, None),
        ("database", "shop", 18, 54, D("75.00")),
    }


def test_active_sessions_longest_first(session_log):
    got = rows(workload.active_sessions(session_log.where("server_id = 's1'")), "pid", "duration_sec")
    assert got == [(7, D("301.00")), (2, D("5.05")), (1, D("5.00")), (5, D("-1.00")), (4, None)]


def test_long_running_queries_run_longer_than_the_limit(session_log):
    got = rows(workload.long_running_queries(session_log.where("server_id = 's1'")), "pid", "duration_sec")
    assert sorted(got) == [(2, D("5.1")), (7, D("301.0"))]


def test_connection_usage_counts_one_database(session_log):
    assert rows(workload.connection_usage(session_log)) == [("s1", T, 5, 2, 1, 1, 10)]


def test_health_report(query_log, session_log):
    got = rows(workload.health_report(query_log, session_log), "server_id", "check", "value", "threshold", "status")
    assert set(got) == {
        ("s1", "cache_hit", D("75.00"), D("95.00"), "WARN"),
        ("s3", "cache_hit", None, D("95.00"), "OK"),
        ("s1", "long_queries", D("0.00"), D("0.00"), "OK"),
        ("s2", "long_queries", D("1.00"), D("0.00"), "WARN"),
        ("s1", "connections", D("70.00"), D("80.00"), "OK"),
        ("s2", "connections", D("100.00"), D("80.00"), "WARN"),
    }


def test_log_lines_are_dealt_out_before_repeats_are_removed(spark, capsys):
    log = spark.range(10).selectExpr("id AS entry_id", "'SELECT 1' AS query")
    workload.dedupe_query_log(log.union(log)).explain()
    below = capsys.readouterr().out.split("Exchange hashpartitioning(entry_id")
    assert len(below) == 2 and "Aggregate" not in below[1]


def test_peak_concurrency_shuffles_log_lines_twice(spark, capsys):
    """Once by entry_id and once by server and minute; then one small row per minute is left."""
    at = lambda text: datetime.fromisoformat(f"2024-05-01 {text}")
    lines = [
        (1, "a", at("10:00:30"), D("60000.000")),  # began in the hour before, in which no line ends
        (2, "a", at("10:00:20"), D("10000.000")),
        (2, "a", at("10:00:20"), D("10000.000")),
        (3, "a", at("10:00:10"), D("5000.000")),  # ends as the one above begins
        (4, "a", at("12:30:00"), D("7200000.000")),
        (5, "a", at("11:30:00"), D("0.000")),
        (6, "a", at("11:40:00"), None),
        (7, "a", at("12:00:00"), D("60000.000")),
        (8, "b", at("10:00:00"), D("-1.000")),
        (9, None, at("10:00:00"), D("5.000")),
        (10, "b", None, D("5.000")),
        (11, "c", at("14:00:30"), D("60000.000")),
    ]
    log = spark.createDataFrame(lines, "entry_id long, server_id string, ts timestamp_ntz, exec_time_ms decimal(12,3)")
    found = activity.peak_concurrency(log)
    found.explain()
    assert capsys.readouterr().out.count("Exchange ") == 3
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", at("10:00:00"), 3, 2, at("10:00:05")), ("a", at("11:00:00"), 2, 2, at("11:59:00")),
        ("a", at("12:00:00"), 2, 1, at("12:00:00")), ("b", at("10:00:00"), 1, 0, at("10:00:00")),
        ("c", at("14:00:00"), 1, 1, at("14:00:00")),
    ]
