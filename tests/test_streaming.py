"""Streams fed in stages, with repeated rows across files and a restart in between."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from marketlens.plans import workload
from marketlens.sources.tables import read_table, schema
from marketlens.streaming import workload as workload_stream
from tests.conftest import as_rows


def _stage(df, folder, parts, seed=3):
    """Split ``df`` into ``parts`` random slices written as separate files; slice 0 is
    written twice so repeated lines arrive in different batches."""
    slices = df.randomSplit([1.0] * parts, seed)
    slices.append(slices[0])
    paths = []
    for i, s in enumerate(slices):
        p = f"{folder}/incoming/part{i:02d}"
        s.write.parquet(p)
        paths.append(p)
    return paths


def _arrive(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(f"{p}/{f}", f"{landing}/{os.path.basename(p)}-{f}")


def test_statement_stats_stream_equals_batch(spark, data_root, scratch):
    log = read_table(spark, f"{data_root}/odd", "query_log")
    parts = _stage(log, scratch, 3)
    landing, results, ckpt = f"{scratch}/landing", f"{scratch}/stats", f"{scratch}/ckpt"
    _arrive(parts[:1], landing)
    workload_stream.start_statement_stats(spark, landing, results, ckpt).awaitTermination()
    _arrive(parts[1:], landing)
    workload_stream.start_statement_stats(spark, landing, results, ckpt, max_files_per_trigger=1).awaitTermination()
    got = workload_stream.read_statement_stats(spark, results)
    assert as_rows(got.collect()) == as_rows(workload.statement_stats(log).collect())


def test_alerts_once_each(spark, data_root, scratch):
    sessions = read_table(spark, f"{data_root}/odd", "session_log")
    parts = _stage(sessions, scratch, 2)
    landing, alerts, ckpt = f"{scratch}/landing", f"{scratch}/alerts", f"{scratch}/ckpt"
    _arrive(parts, landing)
    workload_stream.start_long_running_alerts(spark, landing, alerts, ckpt, max_files_per_trigger=1).awaitTermination()
    got = workload_stream.read_alerts(spark, alerts)
    assert as_rows(got.collect()) == as_rows(workload.long_running_queries(sessions).collect())


def test_hourly_workload_takes_late_lines_after_a_restart(spark, scratch):
    # made-up log lines: the second file holds a late line of the first hour and a repeated one
    line = lambda k, hour, ms: (k, datetime(2019, 10, 1, hour, 5), "s1", "d", "u", "q", None, Decimal(ms), 1, 0, 2, 0, 0)
    log = lambda *rows: spark.createDataFrame(rows, schema("query_log")).coalesce(1)
    source, results, ckpt = f"{scratch}/log", f"{scratch}/hourly", f"{scratch}/ckpt"
    log(line(1, 1, 10), line(2, 2, 5)).write.parquet(source)
    workload_stream.start_hourly_workload(spark, source, results, ckpt).awaitTermination()
    log(line(3, 1, 7), line(2, 2, 5)).write.mode("append").parquet(source)
    workload_stream.start_hourly_workload(spark, source, results, ckpt).awaitTermination()
    got = workload_stream.read_hourly_workload(spark, results)
    assert as_rows(got.collect()) == as_rows([("s1", datetime(2019, 10, 1, 1), 2, 17.0, 4), ("s1", datetime(2019, 10, 1, 2), 1, 5.0, 2)])
    # the second batch wrote the hour that it changed and no other
    assert spark.read.parquet(f"{results}/batch_id=1").count() == 1
