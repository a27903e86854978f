"""Text helpers for the reference SQL kept beside each query (DuckDB dialect).

The reference SQL states what a query returns in plain SQL over the raw tables; tests run it
with DuckDB and compare.  Ratios there are rounded with integer arithmetic, because DuckDB
turns decimal division into double.
"""

from __future__ import annotations


def sql_ratio(num: str, den: str, digits: int, scale: int = 2, precision: int = 20) -> str:
    """SQL for ``num / den`` rounded half away from zero, exactly; NULL when ``den`` is 0."""
    n = f"CAST(({num}) * {10**scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10**scale} AS HUGEINT)"
    unit = "1" if digits == 0 else "0." + "0" * (digits - 1) + "1"
    q = f"((2 * abs({n}) * {10**digits} + abs({d})) // (2 * abs({d})))"
    sign = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END)"
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(CAST({sign} * {q} AS DECIMAL(38,0)) "
        f"* CAST('{unit}' AS DECIMAL({digits + 1},{digits})) AS DECIMAL({precision},{digits})) END)"
    )


# Deduplicated, trimmed views of the raw tables, used as CTEs by the reference SQL.
CLEAN_CTES = """
o AS (SELECT DISTINCT rtrim(order_id) AS order_id, rtrim(customer_id) AS customer_id, status,
             purchase_timestamp, approved_at, delivered_carrier_date, delivered_customer_date,
             estimated_delivery_date
      FROM shop_orders),
i AS (SELECT rtrim(order_id) AS order_id, order_item_id, rtrim(product_id) AS product_id,
             rtrim(seller_id) AS seller_id, shipping_limit_date, price, freight_value
      FROM (SELECT DISTINCT * FROM order_items)),
r AS (SELECT DISTINCT rtrim(review_id) AS review_id, rtrim(order_id) AS order_id, score
      FROM order_reviews),
c AS (SELECT rtrim(customer_id) AS customer_id, rtrim(customer_unique_id) AS customer_unique_id,
             zip_code_prefix, city, state FROM customers),
s AS (SELECT rtrim(seller_id) AS seller_id, zip_code_prefix, city, state FROM sellers),
p AS (SELECT rtrim(product_id) AS product_id, category_name FROM products)
"""
