"""Jobs give the same rows however a table is stored, and after interrupted or failed runs."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans import store
from marketlens.sources import fs
from marketlens.sources.csv import read_csv
from marketlens.sources.tables import FILE_NAMES
from tests.conftest import as_rows


@pytest.mark.parametrize("job, table", [
    (jobs.order_ingest_stream, "orders"),
    (jobs.statement_stats_stream, "query_log"),
    (jobs.hourly_workload_stream, "query_log"),
    (jobs.long_running_alerts_stream, "session_log"),
])
def test_streams_read_files_and_folders_alike(spark, data_root, scratch, job, table):
    source, name = f"{data_root}/sf0.001", f"{FILE_NAMES.get(table, table)}.parquet"
    spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{scratch}/{name}")
    assert as_rows(job(spark, scratch).collect()) == as_rows(job(spark, source).collect())


def test_half_written_partitions_are_never_read(spark, data_root, scratch):
    source, out = f"{data_root}/sf0.001", f"{scratch}/by_year"
    orders = spark.read.parquet(f"{source}/shop_orders.parquet")
    # a run that stopped after one partition
    orders.limit(3).write.parquet(f"{out}/partition=orders_2016")
    report = jobs.partition_report(spark, source, out=out)
    assert sum(r["rows"] for r in report.collect()) == orders.count()
    scan = jobs.partitioned_range_scan(spark, source, out=out)
    assert scan.count() == orders.where("purchase_timestamp >= '2017-11-01' AND purchase_timestamp < '2017-12-01'").count()


def test_recency_does_not_depend_on_the_session_zone(spark, data_root):
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(as_rows(jobs.rfm_segments(spark, f"{data_root}/sf0.001", limit=None).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]


def test_any_path_serves_for_buckets_and_snapshots(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    assert jobs.bucket_for_join(spark, source, buckets=4, out=f"{scratch}/my.buckets").count() > 0
    folder = f"{scratch}/taken"
    jobs.snapshot_export(spark, source, folder, names=["orders", "sellers"])
    (taken,) = fs.list_names(spark, folder)
    restored = jobs.snapshot_restore(spark, source, f"{scratch}/any.root", folder=f"{folder}/{taken}", names=["sellers"])
    assert [(r["table_name"], r["matches"]) for r in restored.collect()] == [("sellers", True)]


def test_refreshes_count_up_by_one(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    for expected in (1, 2):
        rows = {r["summary_name"]: r for r in jobs.refresh_summaries(spark, source, scratch).collect()}
        assert rows["monthly_sales"]["version"] == expected and rows["monthly_sales"]["published"]
        assert store.published_version(spark, scratch, "category_revenue") is None


def test_csv_sets_unparsable_values_aside(spark, scratch):
    (spark.createDataFrame([("a,b",), ("1,x",), ("abc,y",), (",z",), ("4",)], "value string").coalesce(1).write.text(f"{scratch}/csv"))
    schema = spark.createDataFrame([], "n int, t string").schema
    rows, rejected = read_csv(spark, f"{scratch}/csv", schema)
    assert rows.count() == 2 and as_rows(rows.collect()) == as_rows([(1, "x"), (None, "z")])
    assert {r["n"]: r["unparsed"] for r in rejected.collect()} == {"abc": ["n"], "4": []}
