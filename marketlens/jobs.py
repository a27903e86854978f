"""One entry point per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the tables as ``<name>.parquet``.  Jobs that write
(layouts, stored summaries, snapshots, streams) put their files in a new folder under the
cluster's shared folder (:func:`marketlens.session.run_dir`) unless one is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import chains, layout, quality
from marketlens.operators.ranking import SortKey
from marketlens.plans import activity, analytics, baskets, fulfilment, places, reports, sketches, store, summaries, workload
from marketlens.session import run_dir
from marketlens.sources import fs, loader, snapshot
from marketlens.sources.tables import FILE_NAMES, SCHEMAS, SHOP_TABLES, read_table, table_path
from marketlens.streaming import orders as orders_stream
from marketlens.streaming import workload as workload_stream


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------- business analytics


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders and revenue with growth and running revenue."""
    return analytics.monthly_trend(*_t(spark, tables_dir, "orders", "order_items"))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and mean instalments per month and payment type."""
    return fulfilment.payment_mix(*_t(spark, tables_dir, "order_payments", "orders"))


def delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of late deliveries and their median delay per seller state and month."""
    return fulfilment.delivery_delays(*_t(spark, tables_dir, "orders", "order_items", "sellers"))


def delivery_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders that arrive within n days, per customer state."""
    return fulfilment.delivery_time_curve(*_t(spark, tables_dir, "orders", "customers"))


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose payments differ from the price and freight of their items."""
    return fulfilment.payment_reconciliation(*_t(spark, tables_dir, "orders", "order_items", "order_payments"))


def shipping_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, mean distance and mean freight between seller and customer states."""
    return fulfilment.shipping_lanes(
        *_t(spark, tables_dir, "order_items", "orders", "customers", "sellers", "geolocation")
    )


def nearest_sellers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The sellers closest to each zip prefix."""
    return places.nearest_sellers(*_t(spark, tables_dir, "geolocation", "sellers"), n=n)


def city_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare spellings of cities with the common one that each probably stands for."""
    return places.city_spellings(*_t(spark, tables_dir, "customers", "sellers", "geolocation"))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than chance."""
    return baskets.bought_together(*_t(spark, tables_dir, "order_items"))


def product_category_rank(spark: SparkSession, tables_dir: str, limit: int | None = 50) -> DataFrame:
    """Product revenue rank, running total and share within its category."""
    return analytics.product_category_rank(
        *_t(spark, tables_dir, "order_items", "products", "product_categories"), limit=limit
    )


def cohort_retention(spark: SparkSession, tables_dir: str, limit: int | None = 60) -> DataFrame:
    """Monthly first-purchase cohorts of persons and their activity in later months."""
    return analytics.cohort_retention(*_t(spark, tables_dir, "orders", "customers"), limit=limit)


def rfm_segments(spark: SparkSession, tables_dir: str, limit: int | None = 30) -> DataFrame:
    """RFM quintiles and segments; recency by last purchase descending (most recent buyers
    score 1)."""
    return analytics.rfm_segments(
        *_t(spark, tables_dir, "orders", "order_items", "customers"), limit=limit
    )


def rfm_segments_recent_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM quintiles and segments for every person, most recent buyers scoring 5."""
    return analytics.rfm_segments(
        *_t(spark, tables_dir, "orders", "order_items", "customers"),
        limit=None,
        recent_is_high=True,
    )


def seller_ranking(spark: SparkSession, tables_dir: str, limit: int | None = 20) -> DataFrame:
    """Seller revenue rank, percentile and running revenue over item-by-review rows."""
    return analytics.seller_ranking(
        *_t(spark, tables_dir, "order_items", "sellers", "order_reviews"), limit=limit
    )


def seller_ranking_unfanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller ranking for every seller, each item and each review counted once."""
    return analytics.seller_ranking(
        *_t(spark, tables_dir, "order_items", "sellers", "order_reviews"),
        limit=None,
        review_fanout=False,
    )


# ---------------------------------------------------------------- summaries


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales summary."""
    return summaries.monthly_sales(*_t(spark, tables_dir, "orders", "order_items"))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue summary per product category."""
    return summaries.category_revenue(
        *_t(spark, tables_dir, "order_items", "products", "product_categories")
    )


def seller_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-seller summary over item-by-review rows."""
    return summaries.seller_performance(
        *_t(spark, tables_dir, "order_items", "sellers", "order_reviews")
    )


def seller_performance_unfanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-seller summary, each item and each review counted once."""
    return summaries.seller_performance(
        *_t(spark, tables_dir, "order_items", "sellers", "order_reviews"), review_fanout=False
    )


# ---------------------------------------------------------------- operational reports


def _first_customer_id(customers: DataFrame) -> str:
    return customers.agg(F.min(F.rtrim("customer_id"))).first()[0]


def _busiest_person(customers: DataFrame) -> str:
    row = (
        customers.groupBy(F.rtrim("customer_unique_id").alias("p"))
        .count()
        .orderBy(F.desc("count"), "p")
        .first()
    )
    return row["p"]


def _busiest_zip(geolocation: DataFrame) -> str:
    row = geolocation.groupBy("zip_code_prefix").count().orderBy(F.desc("count"), "zip_code_prefix").first()
    return row["zip_code_prefix"]


def customer_orders(spark: SparkSession, tables_dir: str, customer_id: str | None = None) -> DataFrame:
    """Orders of one customer id (default: the smallest id in the customer table)."""
    orders, customers = _t(spark, tables_dir, "orders", "customers")
    return reports.customer_orders(orders, customer_id or _first_customer_id(customers))


def person_orders(
    spark: SparkSession, tables_dir: str, customer_unique_id: str | None = None
) -> DataFrame:
    """All orders of one person (default: the person with the most customer ids)."""
    customers, orders = _t(spark, tables_dir, "customers", "orders")
    return reports.person_orders(customers, orders, customer_unique_id or _busiest_person(customers))


def zip_locations(spark: SparkSession, tables_dir: str, zip_code_prefix: str | None = None) -> DataFrame:
    """Coordinates of one zip prefix (default: the prefix with the most rows)."""
    (geo,) = _t(spark, tables_dir, "geolocation")
    return reports.zip_locations(geo, zip_code_prefix or _busiest_zip(geo))


def orders_between(
    spark: SparkSession,
    tables_dir: str,
    lo: str = "2017-11-01 00:00:00",
    hi: str = "2017-11-30 00:00:00",
) -> DataFrame:
    """Orders purchased in an inclusive time range."""
    return reports.orders_between(*_t(spark, tables_dir, "orders"), lo=lo, hi=hi)


def top_products(spark: SparkSession, tables_dir: str, limit: int | None = 20) -> DataFrame:
    """Best-selling products."""
    return reports.top_products(
        *_t(spark, tables_dir, "order_items", "products", "product_categories"), limit=limit
    )


def undelivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders not delivered, newest first."""
    return reports.undelivered_orders(*_t(spark, tables_dir, "orders"))


def top_sellers(spark: SparkSession, tables_dir: str, limit: int | None = 10) -> DataFrame:
    """Sellers with the most item revenue."""
    return reports.top_sellers(*_t(spark, tables_dir, "order_items", "sellers"), limit=limit)


# ---------------------------------------------------------------- workload logs


def dedupe_query_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statement log with repeated lines removed."""
    return workload.dedupe_query_log(read_table(spark, tables_dir, "query_log"))


def statement_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-statement execution totals."""
    return workload.statement_stats(read_table(spark, tables_dir, "query_log"))


def slowest_queries(spark: SparkSession, tables_dir: str, limit: int | None = 10) -> DataFrame:
    """Statements with the highest mean time."""
    return workload.slowest_queries(statement_stats(spark, tables_dir), limit=limit)


def most_called_queries(spark: SparkSession, tables_dir: str, limit: int | None = 10) -> DataFrame:
    """Most frequently executed statements."""
    return workload.most_called_queries(statement_stats(spark, tables_dir), limit=limit)


def io_heavy_queries(spark: SparkSession, tables_dir: str, limit: int | None = 10) -> DataFrame:
    """Statements reading the most blocks from disk."""
    return workload.io_heavy_queries(statement_stats(spark, tables_dir), limit=limit)


def cache_hit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache hit ratio per table and per database."""
    return workload.cache_hit_ratio(read_table(spark, tables_dir, "query_log"))


def statement_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 execution time per statement."""
    return workload.statement_latency_percentiles(read_table(spark, tables_dir, "query_log"))


def statement_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements that run slower in the latest week than in the week before."""
    return workload.statement_regressions(read_table(spark, tables_dir, "query_log"))


def active_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-idle sessions at each sample, longest-running first."""
    return workload.active_sessions(read_table(spark, tables_dir, "session_log"))


def long_running_queries(spark: SparkSession, tables_dir: str, seconds: float = 5) -> DataFrame:
    """Active statements running longer than ``seconds`` when sampled."""
    return workload.long_running_queries(read_table(spark, tables_dir, "session_log"), seconds)


def blocking_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting sessions paired with their direct blockers."""
    return workload.blocking_pairs(read_table(spark, tables_dir, "session_log"))


def root_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heads of the blocking chains of every blocked session."""
    return chains.root_blockers(workload.blocking_edges(read_table(spark, tables_dir, "session_log")))


def lock_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each blocked session the last change that its blocker's user had finished."""
    return activity.lock_suspects(*_t(spark, tables_dir, "session_log", "query_log"))


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most statements that ran at once, per server and hour."""
    return activity.peak_concurrency(*_t(spark, tables_dir, "query_log"))


def connection_usage(spark: SparkSession, tables_dir: str, datname: str = "shop") -> DataFrame:
    """Sessions by state per sample of one database, beside the connection limit."""
    return workload.connection_usage(read_table(spark, tables_dir, "session_log"), datname)


def health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health checks per server."""
    return workload.health_report(
        read_table(spark, tables_dir, "query_log"), read_table(spark, tables_dir, "session_log")
    )


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buying persons per month."""
    return sketches.approx_monthly_customers(*_t(spark, tables_dir, "orders", "customers"))


# ---------------------------------------------------------------- data quality


def _shop(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per declared rule over the raw shop tables."""
    return quality.quality_report(_shop(spark, tables_dir, *SHOP_TABLES))


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with NULL in a NOT NULL column."""
    return quality.null_violations(_shop(spark, tables_dir, *quality.NOT_NULL))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key values occurring more than once."""
    return quality.duplicate_keys(_shop(spark, tables_dir, *quality.PRIMARY_KEYS))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key values without a parent."""
    names = {t for fk in quality.FOREIGN_KEYS for t in (fk[0], fk[2])}
    return quality.orphan_references(_shop(spark, tables_dir, *sorted(names)))


def review_score_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with a score outside 1..5."""
    return quality.review_score_violations(read_table(spark, tables_dir, "order_reviews"))


def type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that do not fit their declared types."""
    names = ("customers", "sellers", "products", "orders", "order_items", "order_payments",
             "geolocation", "product_categories")
    return quality.type_violations(_shop(spark, tables_dir, *names))


def null_unknown_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with unknown categories set to NULL."""
    return quality.null_unknown_categories(*_t(spark, tables_dir, "products", "product_categories"))


# ---------------------------------------------------------------- table layout

ORDER_COLUMNS = [
    "order_id", "customer_id", "status", "purchase_timestamp", "approved_at",
    "delivered_carrier_date", "delivered_customer_date", "estimated_delivery_date",
]


def _record_metrics(spark: SparkSession, path: str, rows: list[tuple[str, int]]) -> None:
    """Keep scan measurements beside a rewritten table (``_`` folders are not table data)."""
    spark.createDataFrame(rows, "measure string, rows_scanned bigint").coalesce(1).write.mode(
        "error"
    ).json(f"{path}/_scan_metrics")


def partition_orders_by_year(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Copy all orders into a table partitioned by purchase year (2016-2019 and default)."""
    path = out or f"{run_dir(spark, 'orders_by_year')}/orders_partitioned"
    return layout.partition_by_year(read_table(spark, tables_dir, "orders"), "purchase_timestamp", path)


def _orders_by_year(spark: SparkSession, tables_dir: str, out: str | None) -> str:
    """Path of a finished year-partitioned copy at ``out`` or, if a run that was stopped left a
    part of one there, beside it; written first if there is none."""
    path = first = out or f"{run_dir(spark, 'orders_by_year')}/orders_partitioned"
    attempt = 1
    while fs.exists(spark, path) and not fs.exists(spark, f"{path}/{layout.FINISHED}"):
        attempt += 1
        path = f"{first}-{attempt}"
    if not fs.exists(spark, path):
        partition_orders_by_year(spark, tables_dir, path)
    return path


def partitioned_range_scan(
    spark: SparkSession,
    tables_dir: str,
    lo: str = "2017-11-01 00:00:00",
    hi: str = "2017-12-01 00:00:00",
    out: str | None = None,
) -> DataFrame:
    """Orders in ``[lo, hi)`` read from the year-partitioned copy, touching only the
    partitions that can hold them."""
    path = _orders_by_year(spark, tables_dir, out)
    return layout.partition_scan(spark, path, SCHEMAS["orders"], "purchase_timestamp", lo, hi)


def partition_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rows and bytes per partition of the year-partitioned orders copy."""
    path = _orders_by_year(spark, tables_dir, out)
    return layout.partition_report(spark, path)


def _month_filter(df: DataFrame, with_date: bool) -> DataFrame:
    lo, hi = "2017-11-01", "2017-12-01"
    ts = F.col("purchase_timestamp")
    cond = (ts >= F.lit(f"{lo} 00:00:00").cast("timestamp_ntz")) & (
        ts < F.lit(f"{hi} 00:00:00").cast("timestamp_ntz")
    )
    if with_date:
        d = F.col("purchase_date")
        cond = cond & (d >= F.lit(lo).cast("date")) & (d < F.lit(hi).cast("date"))
    return df.where(cond)


def cluster_orders_by_time(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite orders laid out by purchase time; records rows scanned by a one-month read
    before and after."""
    path = out or f"{run_dir(spark, 'orders_by_time')}/orders"
    orders = read_table(spark, tables_dir, "orders")
    stored = layout.cluster_by_time(orders, "purchase_timestamp", path)
    before = layout.rows_scanned(_month_filter(orders, with_date=False))
    after = layout.rows_scanned(_month_filter(stored, with_date=True))
    _record_metrics(spark, path, [("one_month_before", before), ("one_month_after", after)])
    return stored


def cluster_by_lookup_key(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite customers (one copy per id key) and geolocation (by zip prefix) for point
    lookups; records rows scanned by one lookup before and after.  Returns the customer_id
    copy and the geolocation copy, tagged by ``source_table``."""
    root = out or run_dir(spark, "lookup_layout")
    customers, geo = _t(spark, tables_dir, "customers", "geolocation")
    copies = {
        "customer_id": layout.cluster_by_key(customers, "customer_id", f"{root}/customers_by_customer_id"),
        "customer_unique_id": layout.cluster_by_key(
            customers, "customer_unique_id", f"{root}/customers_by_customer_unique_id"
        ),
        "zip_code_prefix": layout.cluster_by_key(geo, "zip_code_prefix", f"{root}/geolocation_by_zip"),
    }
    sources = {"customer_id": customers, "customer_unique_id": customers, "zip_code_prefix": geo}
    metrics = []
    for key, copy in copies.items():
        probe = sources[key].select(key).where(F.col(key).isNotNull()).orderBy(key).first()[0]
        metrics.append((f"{key}_before", layout.rows_scanned(sources[key].where(F.col(key) == probe))))
        metrics.append((f"{key}_after", layout.rows_scanned(copy.where(F.col(key) == probe))))
    _record_metrics(spark, root, metrics)
    c = copies["customer_id"].select(
        F.lit("customers").alias("source_table"), "customer_id", "customer_unique_id",
        "zip_code_prefix", "city", "state",
        F.lit(None).cast("string").alias("latitude"), F.lit(None).cast("string").alias("longitude"),
    )
    g = copies["zip_code_prefix"].select(
        F.lit("geolocation").alias("source_table"),
        F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("customer_unique_id"),
        "zip_code_prefix", "city", "state",
        F.col("latitude").cast("string").alias("latitude"),
        F.col("longitude").cast("string").alias("longitude"),
    )
    return c.unionByName(g)


def bucket_for_join(
    spark: SparkSession, tables_dir: str, buckets: int | None = None, out: str | None = None
) -> DataFrame:
    """Store orders and items bucketed and sorted on order_id, and join the stored copies
    (the join needs no exchange)."""
    root = out or run_dir(spark, "bucketed")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders, items = _t(spark, tables_dir, "orders", "order_items")
    suffix = uuid.uuid4().hex[:12]
    stored = layout.bucket_tables({"orders": orders, "order_items": items}, "order_id", n, root, suffix)
    o = stored["orders"].select("order_id", "status", "purchase_timestamp")
    i = stored["order_items"].select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )
    # Both sides share bucketing on order_id: a sort-merge join reads matching buckets
    # side by side with no exchange at all, whereas a broadcast would ship one table again.
    return o.join(i.hint("merge"), "order_id")


def undelivered_orders_copy(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stored copy of undelivered orders, newest first, with positions; rebuilt on each run."""
    path = out or f"{run_dir(spark, 'undelivered')}/orders"
    orders = read_table(spark, tables_dir, "orders")
    rows = orders.where(F.col("status") != "delivered").select(
        "order_id", "customer_id", "status", "purchase_timestamp"
    )
    return layout.filtered_copy(rows, path, [SortKey("purchase_timestamp", descending=True)], "order_id")


def column_profile(spark: SparkSession, tables_dir: str, table: str = "orders") -> DataFrame:
    """Per-column null and distinct counts, minimum and maximum of a stored table."""
    name = f"profile_{table}_{run_dir(spark, 'p').rsplit('-', 1)[-1]}"
    return layout.column_profile(spark, table_path(tables_dir, table), name)


# ---------------------------------------------------------------- stored summaries

SUMMARY_KEYS = {"monthly_sales": ["month"], "category_revenue": ["category"], "seller_performance": ["seller_id"]}


def _summary_builders(spark: SparkSession, tables_dir: str) -> dict:
    return {
        "monthly_sales": lambda: monthly_sales(spark, tables_dir),
        "category_revenue": lambda: category_revenue(spark, tables_dir),
        "seller_performance": lambda: seller_performance(spark, tables_dir),
    }


def materialize_summaries(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the three summaries once each, keys enforced; already published ones are kept."""
    root = root or run_dir(spark, "summaries")
    rows = []
    for name, build in _summary_builders(spark, tables_dir).items():
        n, ok = store.materialize(spark, root, name, build, SUMMARY_KEYS[name])
        rows.append((name, n, ok))
    return spark.createDataFrame(rows, "summary_name string, rows_stored bigint, published boolean")


def refresh_summaries(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Recompute every summary as a new version and switch readers to it when its key holds.
    In a new store this makes the first version."""
    root = root or run_dir(spark, "summaries")
    builders = _summary_builders(spark, tables_dir)
    rows = []
    for name, build in builders.items():
        version, n, ok = store.refresh(spark, root, name, build, SUMMARY_KEYS[name])
        rows.append((name, version, n, ok))
    return spark.createDataFrame(
        rows, "summary_name string, version bigint, rows_stored bigint, published boolean"
    )


def summary_preview(spark: SparkSession, tables_dir: str, root: str | None = None, limit: int = 5) -> DataFrame:
    """The first rows of stored summaries: earliest months of monthly_sales and the sellers
    of seller_performance with the highest revenue."""
    root = root or run_dir(spark, "summaries")
    builders = _summary_builders(spark, tables_dir)
    for name in ("monthly_sales", "seller_performance"):
        store.materialize(spark, root, name, builders[name], SUMMARY_KEYS[name])
    months = store.read_summary(spark, root, "monthly_sales").orderBy("month").limit(limit)
    sellers = (
        store.read_summary(spark, root, "seller_performance")
        .orderBy(F.desc_nulls_first("total_revenue"), "seller_id")
        .limit(limit)
    )
    w_month = Window.orderBy("month")
    w_seller = Window.orderBy(F.desc_nulls_first("total_revenue"), "seller_id")
    a = months.select(
        F.lit("monthly_sales").alias("summary_name"),
        F.date_format("month", "yyyy-MM").alias("entry"),
        "total_revenue",
        F.row_number().over(w_month).cast("int").alias("position"),
    )
    b = sellers.select(
        F.lit("seller_performance").alias("summary_name"),
        F.col("seller_id").alias("entry"),
        "total_revenue",
        F.row_number().over(w_seller).cast("int").alias("position"),
    )
    return a.unionByName(b)


# ---------------------------------------------------------------- snapshots


def snapshot_export(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    names: list[str] | None = None,
    schema_only: bool = False,
) -> DataFrame:
    """Compressed, timestamped copy of the shop tables with a manifest written last."""
    root = root or run_dir(spark, "snapshots")
    _, manifest = snapshot.snapshot_export(_shop(spark, tables_dir, *SHOP_TABLES), root, names, schema_only)
    return manifest


def snapshot_restore(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    folder: str | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Restore a snapshot, or the tables ``names`` of it, into a new database and compare each
    with the manifest.  ``folder`` is an existing snapshot; without it one is taken first."""
    root = root or run_dir(spark, "snapshots")
    if folder is None:
        folder, _ = snapshot.snapshot_export(_shop(spark, tables_dir, *SHOP_TABLES), root, names)
    run = uuid.uuid4().hex[:12]
    return snapshot.snapshot_restore(spark, folder, f"{root}/restored_{run}", f"restored_{run}", names)


# ---------------------------------------------------------------- loading


def load_marketplace(
    spark: SparkSession, tables_dir: str, out: str | None = None, on_error: str = "quarantine"
) -> DataFrame:
    """Load the nine raw shop tables into typed, validated tables (see
    :mod:`marketlens.sources.loader`)."""
    out = out or run_dir(spark, "loaded")
    return loader.load_marketplace(spark, _shop(spark, tables_dir, *SHOP_TABLES), out, on_error)


# ---------------------------------------------------------------- streams


def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream a table from.  A table stored as a folder is streamed
    from there; one stored as a single file is picked out of ``tables_dir``, as streams only
    read folders."""
    path = table_path(tables_dir, name)
    if fs.is_folder(spark, path):
        return path, "*.parquet"
    return tables_dir, f"{FILE_NAMES.get(name, name)}.parquet"


def order_ingest_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the order files of ``tables_dir`` into the orders table until drained."""
    root = root or run_dir(spark, "order_ingest")
    source, pattern = _stream_source(spark, tables_dir, "orders")
    q = orders_stream.start_order_ingest(
        spark, source, f"{root}/orders", f"{root}/quarantine", f"{root}/_checkpoint",
        file_filter=pattern,
    )
    q.awaitTermination()
    return orders_stream.read_orders(spark, f"{root}/orders")


def statement_stats_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the statement log into per-statement totals until drained."""
    root = root or run_dir(spark, "statement_stats_stream")
    source, pattern = _stream_source(spark, tables_dir, "query_log")
    q = workload_stream.start_statement_stats(
        spark, source, f"{root}/stats", f"{root}/_checkpoint", file_filter=pattern
    )
    q.awaitTermination()
    return workload_stream.read_statement_stats(spark, f"{root}/stats")


def hourly_workload_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the statement log into per-server hourly figures until drained."""
    root = root or run_dir(spark, "hourly_workload_stream")
    source, pattern = _stream_source(spark, tables_dir, "query_log")
    q = workload_stream.start_hourly_workload(
        spark, source, f"{root}/hourly", f"{root}/_checkpoint", file_filter=pattern
    )
    q.awaitTermination()
    return workload_stream.read_hourly_workload(spark, f"{root}/hourly")


def long_running_alerts_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream session samples into long-running statement alerts until drained."""
    root = root or run_dir(spark, "long_running_alerts")
    source, pattern = _stream_source(spark, tables_dir, "session_log")
    q = workload_stream.start_long_running_alerts(
        spark, source, f"{root}/alerts", f"{root}/_checkpoint", file_filter=pattern
    )
    q.awaitTermination()
    return workload_stream.read_alerts(spark, f"{root}/alerts")
