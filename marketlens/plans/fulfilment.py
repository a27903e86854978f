"""How orders were paid and shipped, and how late they arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import elapsed_days, half_up_ratio, month_start
from marketlens.operators.cleaning import orders_view, trim_ids
from marketlens.plans.sqltext import CLEAN_CTES, sql_ratio

MONEY = "decimal(20,2)"


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean instalments per purchase month and payment type.

    Payments count per order first, so that orders need no distinct count over the raw rows.
    Payments without a dated order drop out; a NULL type is a type of its own.
    """
    paid = trim_ids(payments, "order_payments").dropDuplicates()
    dated = trim_ids(orders.select("order_id", "purchase_timestamp"), "orders").dropDuplicates().where(
        F.col("purchase_timestamp").isNotNull()
    )
    per_order = (
        paid.join(dated, "order_id")
        .groupBy("order_id", month_start("purchase_timestamp").alias("month"), "payment_type")
        .agg(F.sum("payment_value").alias("revenue"), F.sum("payment_installments").alias("installments"),
             F.count("payment_installments").alias("counted"))
    )
    return per_order.groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        half_up_ratio(F.sum("installments"), F.sum("counted"), 2, scale=0, precision=12).alias("mean_installments"),
    )


def delivery_delays(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Share of late deliveries and their median delay in days, per seller state and month.

    An order is late if it arrived on a calendar day after the estimated one.  It counts once for
    every state that one of its known sellers is in.
    """
    wanted = ["order_id", "purchase_timestamp", "delivered_customer_date", "estimated_delivery_date"]
    delivered = trim_ids(orders.where("status = 'delivered'").select(*wanted).dropna(), "orders").dropDuplicates()
    states = trim_ids(sellers.select("seller_id", F.upper(F.trim("state")).alias("seller_state")), "sellers")
    sold_from = (
        trim_ids(items.select("order_id", "seller_id"), "order_items").dropDuplicates()
        .join(states, "seller_id").select("order_id", "seller_state").dropDuplicates()
    )
    delay = F.datediff("delivered_customer_date", "estimated_delivery_date")
    late = F.when(delay > 0, delay)
    return (
        delivered.join(sold_from, "order_id")
        .groupBy("seller_state", month_start("purchase_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"),
             half_up_ratio(F.count(late) * 100, F.count(F.lit(1)), 1, scale=0, precision=5).alias("late_pct"),
             F.median(late).cast("decimal(10,1)").alias("median_delay_days"))
    )


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to the price and freight of their items.

    Both tables are summed per order before they meet, so several items and several payments never
    multiply.  An item without a price and a payment without a value add nothing.
    """
    def total(df: DataFrame, table: str, value: Column, name: str) -> DataFrame:
        rows = trim_ids(df, table).repartition("order_id").dropDuplicates()
        return rows.groupBy("order_id").agg(F.sum(value).cast(MONEY).alias(name))

    owed = total(items, "order_items", F.col("price") + F.col("freight_value"), "items_total")
    paid = total(payments, "order_payments", F.col("payment_value"), "paid_total")
    sums = [F.coalesce(c, F.lit(0).cast(MONEY)).alias(c) for c in ("items_total", "paid_total")]
    return (
        trim_ids(orders.select("order_id", "status"), "orders").repartition("order_id").dropDuplicates()
        .join(owed, "order_id", "left").join(paid, "order_id", "left").select("order_id", "status", *sums)
        .where("items_total <> paid_total")
        .withColumn("difference", (F.col("paid_total") - F.col("items_total")).cast(MONEY))
    )


PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT rtrim(order_id) AS order_id, status FROM shop_orders),
i AS (SELECT order_id, sum(price + freight_value) AS v
      FROM (SELECT DISTINCT * REPLACE (rtrim(order_id) AS order_id, rtrim(product_id) AS product_id,
                                       rtrim(seller_id) AS seller_id) FROM order_items) GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS v
      FROM (SELECT DISTINCT * REPLACE (rtrim(order_id) AS order_id) FROM order_payments) GROUP BY 1)
SELECT o.order_id, status, coalesce(i.v, 0) AS items_total, coalesce(p.v, 0) AS paid_total,
       coalesce(p.v, 0) - coalesce(i.v, 0) AS difference
FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
WHERE coalesce(i.v, 0) <> coalesce(p.v, 0)
"""

EARTH_RADIUS_KM = 6371


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def shipping_lanes(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Items, mean distance and mean freight from each seller state to each customer state.

    A zip prefix lies at the median of its points.  Items are summed per customer place and seller
    before they join sellers, and per pair of places before distances are computed, so that busy
    sellers and places join few rows.  Items without a located seller and customer drop out.
    """
    sums = lambda n, freight, priced: [F.sum(n).alias("items"), F.sum(freight).alias("freight"), F.sum(priced).alias("priced")]
    again = sums("items", "freight", "priced")
    state = F.upper(F.trim("state"))
    sold = trim_ids(items, "order_items").repartition("order_id").dropDuplicates().select("order_id", "seller_id", "freight_value")
    bought = trim_ids(orders.select("order_id", "customer_id"), "orders").repartition("order_id").dropDuplicates()
    buyers = trim_ids(customers.select("customer_id", F.col("zip_code_prefix").alias("to_zip"), state.alias("customer_state")), "customers")
    shops = trim_ids(sellers.select("seller_id", F.col("zip_code_prefix").alias("from_zip"), state.alias("seller_state")), "sellers")
    places = geolocation.groupBy("zip_code_prefix").agg(F.median("latitude").alias("lat"), F.median("longitude").alias("lon"))
    at = lambda side: places.select(F.col("zip_code_prefix").alias(f"{side}_zip"), F.col("lat").alias(f"{side}_lat"), F.col("lon").alias(f"{side}_lon"))
    lanes = (
        sold.join(bought, "order_id").join(buyers.repartition("customer_id").dropDuplicates(), "customer_id")
        .groupBy("to_zip", "customer_state", "seller_id")
        .agg(*sums(F.lit(1), "freight_value", F.when(F.col("freight_value").isNotNull(), 1).otherwise(0)))
        .join(shops.dropDuplicates(), "seller_id")
        .groupBy("from_zip", "seller_state", "to_zip", "customer_state").agg(*again)
        .join(at("from"), "from_zip").join(at("to"), "to_zip")
        .withColumn("km", distance_km(F.col("from_lat"), F.col("from_lon"), F.col("to_lat"), F.col("to_lon")) * F.col("items"))
    )
    return lanes.groupBy("seller_state", "customer_state").agg(*again, F.sum("km").alias("km")).select(
        "seller_state", "customer_state", "items", (F.col("km") / F.col("items")).alias("mean_distance_km"),
        half_up_ratio(F.col("freight"), F.col("priced"), 2, precision=12).alias("mean_freight"),
    )


SHIPPING_LANES_SQL = f"""
WITH g AS (SELECT zip_code_prefix AS zip, radians(median(CAST(latitude AS DOUBLE))) AS lat,
                  radians(median(CAST(longitude AS DOUBLE))) AS lon
           FROM geolocation GROUP BY 1),
i AS (SELECT DISTINCT * REPLACE (rtrim(order_id) AS order_id, rtrim(product_id) AS product_id,
                                 rtrim(seller_id) AS seller_id) FROM order_items),
o AS (SELECT DISTINCT rtrim(order_id) AS order_id, rtrim(customer_id) AS customer_id FROM shop_orders),
c AS (SELECT DISTINCT rtrim(customer_id) AS customer_id, zip_code_prefix AS zip, upper(trim(state)) AS st FROM customers),
s AS (SELECT DISTINCT rtrim(seller_id) AS seller_id, zip_code_prefix AS zip, upper(trim(state)) AS st FROM sellers)
SELECT s.st AS seller_state, c.st AS customer_state, count(*) AS items,
       avg({EARTH_RADIUS_KM} * atan2(
           sqrt(pow(cos(b.lat) * sin(b.lon - a.lon), 2)
                + pow(cos(a.lat) * sin(b.lat) - sin(a.lat) * cos(b.lat) * cos(b.lon - a.lon), 2)),
           sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(b.lon - a.lon))) AS mean_distance_km,
       {sql_ratio("sum(freight_value)", "count(freight_value)", 2, precision=12)} AS mean_freight
FROM i JOIN o USING (order_id) JOIN c USING (customer_id) JOIN s USING (seller_id)
JOIN g a ON a.zip = s.zip JOIN g b ON b.zip = c.zip GROUP BY 1, 2
"""


def delivery_time_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_state, day, at_risk, delivered, delivered_share): the share of a state's orders that
    arrives within ``day`` days, one row for each number of days after which an order arrived.

    Orders still on their way count as long as they have been followed, up to the latest delivery of
    all; leaving them out would promise too short times.  Of the ``at_risk`` orders, those not arrived
    and still followed at that day, ``delivered`` arrive on it, and the shares not arriving multiply
    (the Kaplan-Meier estimate).  Undelivered orders that were canceled or are unavailable drop out.
    """
    last = orders.agg(F.max("delivered_customer_date").alias("latest"))
    gone = F.col("status").isin("canceled", "unavailable") & F.col("delivered_customer_date").isNull()
    end = F.coalesce("delivered_customer_date", "latest")
    followed = (
        orders_view(orders, "customer_id", "status", "purchase_timestamp", "delivered_customer_date", key="customer_id")
        .where(F.col("purchase_timestamp").isNotNull() & ~F.coalesce(gone, F.lit(False)))
        .crossJoin(F.broadcast(last))  # one row
        .where(end >= F.col("purchase_timestamp"))
    )
    states = trim_ids(customers.select("customer_id", F.upper(F.trim("state")).alias("customer_state")), "customers")
    per_day = followed.join(states, "customer_id", "left").groupBy(
        "customer_state", elapsed_days(end, F.col("purchase_timestamp")).cast("int").alias("day")
    ).agg(F.count(F.lit(1)).alias("ended"), F.count("delivered_customer_date").alias("delivered"))
    # one row per state and number of days
    later = Window.partitionBy("customer_state").orderBy(F.desc("day"))
    so_far = Window.partitionBy("customer_state").orderBy("day")
    at_risk = per_day.withColumn("at_risk", F.sum("ended").over(later)).where("delivered > 0")
    waiting = F.product(1 - F.col("delivered") / F.col("at_risk")).over(so_far)
    return at_risk.select("customer_state", "day", "at_risk", "delivered", (1 - waiting).alias("delivered_share"))


DELIVERY_TIME_CURVE_SQL = f"""
WITH {CLEAN_CTES},
f AS (SELECT upper(trim(c.state)) AS customer_state, o.delivered_customer_date AS done, purchase_timestamp AS start,
             coalesce(o.delivered_customer_date, (SELECT max(delivered_customer_date) FROM shop_orders)) AS stop
      FROM o LEFT JOIN c ON c.customer_id = o.customer_id
      WHERE purchase_timestamp IS NOT NULL
        AND NOT (coalesce(status, '') IN ('canceled', 'unavailable') AND o.delivered_customer_date IS NULL)),
n AS (SELECT customer_state, CAST(floor(epoch_us(stop - start) / 86400000000) AS INTEGER) AS day, count(*) AS ended, count(done) AS delivered
      FROM f WHERE stop >= start GROUP BY ALL),
k AS (SELECT *, CAST(sum(ended) OVER (PARTITION BY customer_state ORDER BY day DESC) AS BIGINT) AS at_risk FROM n)
SELECT customer_state, day, at_risk, delivered,
       1 - product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY day) AS delivered_share
FROM k WHERE delivered > 0
"""
