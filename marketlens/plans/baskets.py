"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.cleaning import trim_ids


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often than chance.

    One row per unordered pair (product_a < product_b); lift is the pair's share of all orders over
    the product of both shares.  Units and repeated rows do not count.  Baskets are partitioned on
    the order once, which serves the removal of repeats, the pairing and the number of orders.
    """
    baskets = trim_ids(items.select("order_id", "product_id"), "order_items").repartition("order_id").dropDuplicates()
    left = baskets.withColumnRenamed("product_id", "product_a")
    right = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        left.join(right, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    n = baskets.agg(F.count_distinct("order_id").alias("n"))  # one row
    lift = F.col("orders_together") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(of("a"), "product_a").join(of("b"), "product_b").crossJoin(n)
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT rtrim(order_id) AS o, rtrim(product_id) AS p FROM order_items),
c AS (SELECT p, count(*) AS n FROM b GROUP BY p),
t AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, t.n AS orders_together, ca.n AS orders_a, cb.n AS orders_b,
       CAST(t.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM b) / (ca.n * cb.n) AS lift
FROM t JOIN c ca ON ca.p = t.a JOIN c cb ON cb.p = t.b
"""
