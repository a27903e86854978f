"""Summaries brought up to date when orders, items and reviews arrive, without reading all again.

The arrived rows are kept by the month of their order, and each month has its own partial sums.  A
delivery touches few months: those of its orders, and those of older orders that got an item or a
review.  Only their rows are read and summed again, and only for the sums that the arrived tables
enter; the summaries are then added up from the partial sums of all months.  Which month an order
belongs to is looked up among the stored orders.

A delivery is stored beside the older rows of its months, which are not written again.  Rows that
repeat count once, in one delivery or in several, so a delivery may be sent again or resumed after a
stop.  Items and reviews that come before their order wait in a part of their own, which every update
sorts anew.  So is a month that lies in many folders: this merges them and drops what repeats.

Layout under a store root::

    <root>/rows/<table>/attempt=<attempt>/part=<month>   what arrived, by month of the order
    <root>/sums/<kind>/attempt=<attempt>/part=<month>    partial sums
    <root>/summaries/<name>/<attempt>
    <root>/versions/<attempt>                            which attempts hold each month's rows and sums
    <root>/_published/<k>.<attempt>                      marker: that attempt is version k

The marker is created last and at once, so readers see all summaries of one version or of the next.
What a stopped update leaves behind is never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.exprs import month_label
from marketlens.operators.cleaning import trim_ids, unique_rows
from marketlens.plans import summaries
from marketlens.sources import fs
from marketlens.sources.tables import column_names, schema

#: The columns kept of each table.  An item is told from others by its whole row.
TABLES = {
    "orders": ["order_id", "customer_id", "purchase_timestamp"],
    "order_items": column_names("order_items"),
    "order_reviews": ["review_id", "order_id", "score"],
}
SUMMARIES = ("monthly_sales", "category_revenue", "seller_performance")
#: Parts for rows of orders without a purchase time, and of orders that have not arrived.
UNDATED, WAITING = "undated", "waiting"
#: A month of a table that lies in so many folders is merged by the next update.
MOST_FOLDERS = 30
SUMS = {
    "months": "part string, month timestamp_ntz, order_count bigint, unique_customers bigint, product_revenue decimal(20,2), "
    "freight_revenue decimal(20,2), total_revenue decimal(20,2), avg_order_value decimal(12,2)",
    "sales": "part string, known boolean, category_name string, product_id string, seller_id string, revenue decimal(20,2), priced bigint, orders bigint",
    "sellers": "part string, seller_id string, total_orders bigint, revenue decimal(38,2), priced_rows bigint, score_sum bigint, score_n bigint, review_count bigint",
}
#: The tables that each kind of partial sums is made from.
SOURCES = {"months": ("orders", "order_items"), "sales": ("order_items",), "sellers": ("order_items", "order_reviews")}


def versions(spark: SparkSession, root: str) -> dict[int, str]:
    """The published versions and their attempts, oldest first."""
    marks = [name.split(".") for name in fs.list_names(spark, f"{root}/_published")]
    return dict(sorted((int(m[0]), m[1]) for m in marks if len(m) == 2 and m[0].isdigit()))


def read_summary(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """A summary of the newest version, or of an older one.

    ``category_revenue`` also has ``category_name``, which tells categories of one label apart."""
    published = versions(spark, root)
    if not published:
        raise LookupError(f"no summaries under {root}")
    return spark.read.parquet(f"{root}/summaries/{name}/{published[version or max(published)]}")


def _parts(spark: SparkSession, folder: str, ddl: str, held: dict[str, list[str]]) -> DataFrame:
    """The rows of the parts in ``held`` (part to attempts)."""
    paths = [f"{folder}/attempt={a}/part={part}" for part, attempts in held.items() for a in attempts]
    if not paths:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(f"{ddl}, attempt string").option("basePath", folder).parquet(*paths).drop("attempt")


def _write_parts(rows: DataFrame, folder: str, attempt: str) -> set[str]:
    """Write ``rows`` by ``part``: few files for a small part, several tasks for a large one.  Returns the parts."""
    path = f"{folder}/attempt={attempt}"
    rows.hint("rebalance", "part").write.mode("error").partitionBy("part").parquet(path)
    names = fs.list_names(rows.sparkSession, path)
    return {n.removeprefix("part=") for n in names if n.startswith("part=")}


def _row_schema(table: str) -> str:
    return ", ".join(f"{c} {schema(table)[c].dataType.simpleString()}" for c in TABLES[table]) + ", part string"


def _month_sums(orders: DataFrame, items: DataFrame) -> DataFrame:
    return summaries.monthly_sales(orders, items.drop("part")).withColumn("part", month_label("month"))


def _sale_sums(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of each product by each seller, and a row without them for the orders of each category."""
    items = unique_rows(items, "order_items", "order_id")
    categories = trim_ids(products.select("product_id", "category_name", F.lit(True).alias("known")), "products")
    known = F.coalesce("known", F.lit(False)).alias("known")
    none = F.lit(None).cast("string")
    # summed before the join, which then meets fewer rows
    sales = items.groupBy("part", "product_id", "seller_id").agg(F.sum("price").alias("revenue"), F.count("price").alias("priced"))
    sales = sales.join(categories, "product_id", "left").select(
        "part", known, "category_name", "product_id", "seller_id", F.col("revenue").cast("decimal(20,2)"), "priced", F.lit(0).cast("bigint").alias("orders")
    )
    sold = items.join(categories, "product_id", "left").select("part", known, "category_name", "order_id")
    orders = sold.groupBy("part", "known", "category_name").agg(F.count_distinct("order_id").alias("orders")).select(
        "part", "known", "category_name", none.alias("product_id"), none.alias("seller_id"),
        F.lit(None).cast("decimal(20,2)").alias("revenue"), F.lit(0).cast("bigint").alias("priced"), "orders",
    )
    return sales.union(orders)


def _seller_sums(items: DataFrame, reviews: DataFrame) -> DataFrame:
    reviews = unique_rows(reviews.drop("part"), "order_reviews", "order_id")
    return summaries.seller_sums(unique_rows(items, "order_items", "order_id"), reviews, "part")


def _summarise(sums: dict[str, DataFrame], categories: DataFrame, sellers: DataFrame) -> dict[str, DataFrame]:
    names = categories.select("category_name", "category_name_english")
    by_category = sums["sales"].where("known").groupBy("category_name").agg(
        F.sum("orders").alias("order_count"), F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("seller_id").alias("unique_sellers"), F.sum("revenue").alias("total_revenue"), F.sum("priced").alias("priced_items"),
    )
    added = [c for c in sums["sellers"].columns if c not in ("part", "seller_id")]
    by_seller = sums["sellers"].groupBy("seller_id").agg(*(F.sum(c).alias(c) for c in added))
    sold = sums["sales"].where("product_id IS NOT NULL").groupBy("seller_id").agg(F.count_distinct("product_id").alias("unique_products"))
    return {
        "monthly_sales": sums["months"].drop("part"),
        "category_revenue": summaries.category_rows(by_category.join(names, "category_name", "left"), "category_name"),
        "seller_performance": summaries.performance_columns(summaries.seller_rows(by_seller.join(sold, "seller_id"), sellers)),
    }


def apply_arrivals(
    spark: SparkSession, root: str, arrived: dict[str, DataFrame], products: DataFrame, categories: DataFrame, sellers: DataFrame
) -> list[str]:
    """Take the ``arrived`` rows (orders, order_items, order_reviews) into the summaries under ``root``
    and publish them as a new version.  Returns the months that were read and summed again.

    The first call makes the store.  A product counts under the category that it had when the items
    of its month were last summed.
    """
    published, attempt = versions(spark, root), uuid.uuid4().hex
    state = {"rows": {t: {} for t in TABLES}, "sums": {kind: {} for kind in SUMS}}
    if published:
        state = json.loads(fs.read_text(spark, f"{root}/versions/{published[max(published)]}"))
    rows, sums = state["rows"], state["sums"]

    def stored(table: str, parts: set[str]) -> DataFrame:
        held = {part: attempts for part, attempts in rows[table].items() if part in parts}
        return _parts(spark, f"{root}/rows/{table}", _row_schema(table), held)

    touched, months = {}, None
    try:
        for table, names in TABLES.items():
            new = arrived[table].select(*names)
            again = {part for part, attempts in rows[table].items() if part == WAITING or len(attempts) >= MOST_FOLDERS}
            if again:
                new = new.union(stored(table, again).select(*names)).distinct()
            if table == "orders":
                placed = new.withColumn("part", F.coalesce(month_label("purchase_timestamp"), F.lit(UNDATED)))
            else:
                placed = new.withColumn("key", F.rtrim("order_id")).join(months, "key", "left").select(*names, F.coalesce("part", F.lit(WAITING)).alias("part"))
            came = _write_parts(placed, f"{root}/rows/{table}", attempt)
            rows[table] = {part: attempts for part, attempts in rows[table].items() if part not in again}
            rows[table] |= {part: [*rows[table].get(part, []), attempt] for part in came}
            touched[table] = came | again
            if table == "orders":
                # all orders ever stored: read once for items and reviews
                months = stored(table, set(rows[table])).select(F.rtrim("order_id").alias("key"), "part").repartition("key").distinct()
                months.persist(StorageLevel.DISK_ONLY)
    finally:
        if months is not None:
            months.unpersist()

    make = {"months": _month_sums, "sales": lambda items: _sale_sums(items, products), "sellers": _seller_sums}
    for kind, tables in SOURCES.items():
        affected = set().union(*(touched[t] for t in tables))
        summed = make[kind](*(stored(t, affected) for t in tables)).to(StructType.fromDDL(SUMS[kind]))
        there = _write_parts(summed, f"{root}/sums/{kind}", attempt) & affected
        sums[kind] = {part: a for part, a in sums[kind].items() if part not in affected} | {part: [attempt] for part in there}

    every = {kind: _parts(spark, f"{root}/sums/{kind}", ddl, sums[kind]) for kind, ddl in SUMS.items()}
    for name, summary in _summarise(every, categories, sellers).items():
        summary.write.mode("error").parquet(f"{root}/summaries/{name}/{attempt}")
    fs.touch(spark, f"{root}/versions/{attempt}", json.dumps(state))
    fs.touch(spark, f"{root}/_published/{max(published, default=0) + 1}.{attempt}")
    return sorted(set().union(*touched.values()))


def changed_rows(spark: SparkSession, root: str, since: int = 1) -> DataFrame:
    """(summary_name, summary_key, order_count, total_revenue, changed) of every current summary row;
    changed tells whether version ``since`` lacks the row or has other figures in it."""
    keys = {"monthly_sales": month_label("month"), "category_revenue": F.col("category"), "seller_performance": F.col("seller_id")}
    found = None
    for name, key in keys.items():
        new, old = read_summary(spark, root, name), read_summary(spark, root, name, since)
        whole = F.to_json(F.struct(*new.columns))
        same = old.select(whole.alias("said"), F.lit(False).alias("changed")).distinct()
        orders = "total_orders" if name == "seller_performance" else "order_count"
        rows = new.withColumn("said", whole).join(same, "said", "left").select(
            F.lit(name).alias("summary_name"), key.alias("summary_key"), F.col(orders).alias("order_count"),
            "total_revenue", F.coalesce("changed", F.lit(True)).alias("changed"),
        )
        found = rows if found is None else found.union(rows)
    return found
