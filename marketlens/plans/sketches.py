"""Approximate distinct counts for dashboards over very large order histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exprs import month_start
from marketlens.operators.cleaning import orders_view, trim_ids
from marketlens.plans.sqltext import CLEAN_CTES

# log2 of the theta sketch's nominal entries: exact below 16384 distinct values per month,
# relative standard error about 1 / sqrt(16384) = 0.8% above.
LG_NOM_ENTRIES = 14


def monthly_person_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One theta sketch of buying persons per month (``month, sketch``).

    Sketches are mergeable: stored per month they can be unioned over any range of months
    without touching the orders again."""
    o = orders_view(orders, "customer_id", "purchase_timestamp", key="customer_id").where(
        F.col("purchase_timestamp").isNotNull()
    )
    c = trim_ids(customers.select("customer_id", "customer_unique_id"), "customers")
    return (
        o.join(c, "customer_id")
        .groupBy(month_start("purchase_timestamp").alias("month"))
        .agg(F.theta_sketch_agg("customer_unique_id", LG_NOM_ENTRIES).alias("sketch"))
    )


def approx_monthly_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate number of distinct persons buying in each month (any status)."""
    return monthly_person_sketches(orders, customers).select(
        "month", F.theta_sketch_estimate("sketch").cast("bigint").alias("approx_persons")
    )


APPROX_MONTHLY_CUSTOMERS_SQL = f"""
WITH {CLEAN_CTES}
SELECT CAST(date_trunc('month', o.purchase_timestamp) AS TIMESTAMP) AS month,
       CAST(count(DISTINCT c.customer_unique_id) AS BIGINT) AS approx_persons
FROM o JOIN c ON o.customer_id = c.customer_id
WHERE o.purchase_timestamp IS NOT NULL GROUP BY 1
"""
