"""Plan properties: stay on the JVM, prune scans, avoid needless exchanges."""

from __future__ import annotations

from marketlens import jobs
from marketlens.operators import layout
from marketlens.sources import fs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_reports(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (jobs.monthly_trend, jobs.seller_performance, jobs.category_revenue, jobs.statement_stats,
                jobs.health_report, jobs.blocking_pairs, jobs.cohort_retention):
        plan = _plan(job(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookup_pushes_filter_and_prunes_columns(spark, data_root):
    df = jobs.customer_orders(spark, f"{data_root}/sf0.001", "00000000000000000000000000000000")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(customer_id), StringStartsWith(customer_id," in plan
    assert "approved_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_bucketed_join_has_no_exchange(spark, data_root, scratch):
    df = jobs.bucket_for_join(spark, f"{data_root}/sf0.001", buckets=4, out=scratch)
    assert "Exchange" not in _plan(df)


def test_layouts_scan_fewer_rows(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    stored = jobs.cluster_orders_by_time(spark, d, out=f"{scratch}/t")
    orders = spark.read.parquet(f"{d}/shop_orders.parquet")
    before = layout.rows_scanned(jobs._month_filter(orders, with_date=False))
    after = layout.rows_scanned(jobs._month_filter(stored, with_date=True))
    assert after * 3 < before


def test_partition_scan_reads_only_overlapping_partitions(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    path = f"{scratch}/p"
    jobs.partition_orders_by_year(spark, d, path)
    df = jobs.partitioned_range_scan(spark, d, out=path)
    plan = _plan(df)
    assert "orders_2017" in plan and "orders_2018" not in plan and "orders_default" not in plan
    wide = jobs.partitioned_range_scan(spark, d, lo="2015-06-01 00:00:00", hi="2016-02-01 00:00:00", out=path)
    assert "orders_default" in _plan(wide)
    report = {r["partition"]: r["rows"] for r in jobs.partition_report(spark, d, out=path).collect()}
    assert sum(report.values()) == spark.read.parquet(f"{d}/shop_orders.parquet").count()
    assert set(report) == {"orders_2016", "orders_2017", "orders_2018", "orders_2019", "orders_default"}


def _scans(df) -> int:
    return _plan(df).split("== Initial Plan ==")[0].count("FileScan parquet")


def test_each_table_is_read_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert _scans(jobs.quality_report(spark, d)) == 8  # geolocation has no rules to report
    assert _scans(jobs.duplicate_keys(spark, d)) == 8
    assert _scans(jobs.cache_hit_ratio(spark, d)) == 1
    assert _scans(jobs.category_revenue(spark, d)) == 3


def test_compacted_files_are_near_the_target(spark, data_root, scratch):
    log = spark.read.parquet(f"{data_root}/sf0.01/query_log.parquet")
    log.repartition(48).write.parquet(f"{scratch}/fragments")
    target = layout.table_stats(spark, f"{scratch}/fragments")["size_bytes"] // 8
    report = {r["stage"]: r for r in layout.compact(spark, f"{scratch}/fragments", f"{scratch}/compact", target).collect()}
    sizes = [size for _, size in fs.data_files(spark, f"{scratch}/compact")]
    assert report["after"]["rows"] == log.count() and len(sizes) >= 3
    assert sum(size < target / 2 for size in sizes) <= 1


def test_no_compacted_file_nears_two_targets(spark, scratch):
    rows = spark.range(200_000).selectExpr("xxhash64(id) AS value")
    rows.repartition(20).write.parquet(f"{scratch}/fragments")
    target = int(200_000 * 8 / 1.8)
    layout.compact(spark, f"{scratch}/fragments", f"{scratch}/compact", target)
    sizes = [size for _, size in fs.data_files(spark, f"{scratch}/compact")]
    assert all(target / 2 < size < 1.25 * target for size in sizes)


def test_rows_of_one_key_span_several_files(spark, scratch):
    rows = spark.range(4000).selectExpr("id", "'busy' AS k", "CAST(NULL AS timestamp_ntz) AS t")
    layout.cluster_by_key(rows, "k", f"{scratch}/k")
    layout.cluster_by_time(rows, "t", f"{scratch}/t")
    assert all(len(fs.data_files(spark, f"{scratch}/{x}")) > 8 for x in "kt")
