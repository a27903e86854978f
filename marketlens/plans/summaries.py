"""Summary tables: monthly sales, revenue per category and seller performance.

These are the tables that :mod:`marketlens.plans.store` keeps as versioned, refreshable
copies.  Sums, means and shares have two decimals, rounded half away from zero.

Seller figures "over item-by-review rows" follow a plain left join of reviews to items, in
which an order with two reviews counts each of its items twice.  The join is never built row
by row: with ``k`` item rows of a seller in an order and ``r`` review rows of that order,
every item figure is multiplied by ``max(r, 1)`` and every review figure by ``k``.  Items are
reduced to one row per (order, seller) and reviews to one row per order before they meet, so
neither a hot seller nor an order with many reviews multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import half_up_ratio, month_start
from marketlens.operators.cleaning import items_view, reviews_view, trim_ids
from marketlens.plans.analytics import MONEY, order_revenue
from marketlens.plans.sqltext import CLEAN_CTES, sql_ratio


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month of dated orders with items: distinct orders and customer ids, product,
    freight and total revenue, and the mean value per priced item (``avg_order_value``).
    ``unique_customers`` counts customer ids, not persons."""
    per_order = order_revenue(orders, items, "customer_id")
    return (
        per_order.groupBy(month_start("purchase_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("product_revenue").alias("product_revenue"),
            F.sum("freight_revenue").alias("freight_revenue"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("priced_items").alias("priced_items"),
        )
        .select(
            "month",
            F.col("order_count").cast("bigint").alias("order_count"),
            F.col("unique_customers").cast("bigint").alias("unique_customers"),
            F.col("product_revenue").cast(MONEY).alias("product_revenue"),
            F.col("freight_revenue").cast(MONEY).alias("freight_revenue"),
            F.col("total_revenue").cast(MONEY).alias("total_revenue"),
            half_up_ratio(F.col("total_revenue"), F.col("priced_items"), 2, precision=12).alias(
                "avg_order_value"
            ),
        )
    )


MONTHLY_SALES_SQL = f"""
WITH {CLEAN_CTES},
m AS (SELECT CAST(date_trunc('month', o.purchase_timestamp) AS TIMESTAMP) AS month,
             count(DISTINCT o.order_id) AS order_count,
             count(DISTINCT o.customer_id) AS unique_customers,
             sum(i.price) AS product_revenue, sum(i.freight_value) AS freight_revenue,
             sum(i.price + i.freight_value) AS total_revenue,
             count(i.price) AS priced_items
      FROM o JOIN i ON o.order_id = i.order_id
      WHERE o.purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT month, CAST(order_count AS BIGINT) AS order_count,
       CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(product_revenue AS DECIMAL(20,2)) AS product_revenue,
       CAST(freight_revenue AS DECIMAL(20,2)) AS freight_revenue,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       {sql_ratio("total_revenue", "priced_items", 2, precision=12)} AS avg_order_value
FROM m
"""


def category_revenue(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per product category: one row per (English name, original name) pair,
    labelled with the English name where there is one.  Uncategorized products form a NULL
    row; two originals sharing a translation give two rows with the same label."""
    i = items_view(items, "order_id", "product_id", "seller_id", "price")
    prod = trim_ids(products.select("product_id", "category_name"), "products")
    cats = categories.select("category_name", "category_name_english")
    joined = i.join(prod, "product_id").join(cats, "category_name", "left")
    grouped = joined.groupBy("category_name_english", "category_name").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("seller_id").alias("unique_sellers"),
        F.sum("price").alias("total_revenue"),
        F.count("price").alias("priced_items"),
    )
    return category_rows(grouped)


def category_rows(grouped: DataFrame, *more: str) -> DataFrame:
    """The rows of :func:`category_revenue` from the totals of each pair of category names, with
    ``more`` columns."""
    # the window sees one row per category pair
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return grouped.withColumn("grand_total", grand).select(
        F.coalesce("category_name_english", "category_name").alias("category"),
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("unique_products").cast("bigint").alias("unique_products"),
        F.col("unique_sellers").cast("bigint").alias("unique_sellers"),
        F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        half_up_ratio(F.col("total_revenue"), F.col("priced_items"), 2, precision=12).alias(
            "avg_product_price"
        ),
        half_up_ratio(F.col("total_revenue") * 100, F.col("grand_total"), 2, precision=10).alias(
            "revenue_share_pct"
        ),
        *more,
    )


CATEGORY_REVENUE_SQL = f"""
WITH {CLEAN_CTES},
g AS (SELECT pc.category_name_english, p.category_name,
             count(DISTINCT i.order_id) AS order_count,
             count(DISTINCT i.product_id) AS unique_products,
             count(DISTINCT i.seller_id) AS unique_sellers,
             sum(i.price) AS total_revenue, count(i.price) AS priced_items
      FROM i JOIN p ON i.product_id = p.product_id
             LEFT JOIN product_categories pc ON p.category_name = pc.category_name
      GROUP BY 1, 2)
SELECT coalesce(category_name_english, category_name) AS category,
       CAST(order_count AS BIGINT) AS order_count,
       CAST(unique_products AS BIGINT) AS unique_products,
       CAST(unique_sellers AS BIGINT) AS unique_sellers,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       {sql_ratio("total_revenue", "priced_items", 2, precision=12)} AS avg_product_price,
       {sql_ratio("100 * total_revenue", "sum(total_revenue) OVER ()", 2, precision=10)}
         AS revenue_share_pct
FROM g
"""


def seller_totals(
    items: DataFrame, sellers: DataFrame, reviews: DataFrame, review_fanout: bool = True
) -> DataFrame:
    """Per seller with a sale: ``seller_id, city, state, total_orders, unique_products,
    total_revenue, avg_price, avg_review_score, review_count``.

    With ``review_fanout`` the figures are those of item-by-review rows (see module notes);
    otherwise money comes from items alone and review figures from distinct
    (seller, review, order) triples.  Items of unknown sellers drop out.
    """
    i = items_view(items, "order_id", "seller_id", "product_id", "price")
    per_seller = seller_sums(i, reviews_view(reviews, "score"), review_fanout=review_fanout)
    products = i.select("seller_id", "product_id").distinct().groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("unique_products")
    )
    return seller_rows(per_seller.join(products, "seller_id"), sellers)


def seller_sums(i: DataFrame, reviews: DataFrame, *by: str, review_fanout: bool = True) -> DataFrame:
    """Sums per seller, and per ``by`` columns of the order, over items and reviews without repeats.
    They add up over sets of whole orders."""
    per_order = i.groupBy(*by, "order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )
    rev = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("r"),
        F.sum(F.col("score").cast("bigint")).alias("score_sum"),
        F.count("score").alias("score_n"),
    )
    j = per_order.join(rev, "order_id", "left").fillna(0, ["r", "score_n"])
    if review_fanout:
        item_w = F.greatest(F.col("r"), F.lit(1))
        review_w = F.col("k")
    else:
        item_w = F.lit(1)
        review_w = F.lit(1)
    return j.groupBy(*by, "seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.col("price_sum") * item_w).alias("revenue"),
        F.sum(F.col("price_n") * item_w).alias("priced_rows"),
        F.sum(F.col("score_sum") * review_w).alias("score_sum"),
        F.sum(F.col("score_n") * review_w).alias("score_n"),
        F.sum(F.col("r") * review_w).alias("review_count"),
    )


def seller_rows(per_seller: DataFrame, sellers: DataFrame) -> DataFrame:
    """The rows of :func:`seller_totals` from the sums and ``unique_products`` of each seller."""
    s = trim_ids(sellers.select("seller_id", "city", "state"), "sellers")
    return (
        per_seller.join(s, "seller_id")
        .select(
            "seller_id",
            "city",
            "state",
            F.col("total_orders").cast("bigint").alias("total_orders"),
            F.col("unique_products").cast("bigint").alias("unique_products"),
            F.col("revenue").cast(MONEY).alias("total_revenue"),
            half_up_ratio(F.col("revenue"), F.col("priced_rows"), 2, precision=12).alias("avg_price"),
            half_up_ratio(F.col("score_sum"), F.col("score_n"), 2, scale=0, precision=5).alias(
                "avg_review_score"
            ),
            F.col("review_count").cast("bigint").alias("review_count"),
        )
    )


def seller_performance(
    items: DataFrame, sellers: DataFrame, reviews: DataFrame, review_fanout: bool = True
) -> DataFrame:
    """Per-seller orders, products, revenue, mean price, mean review score and review rows."""
    return performance_columns(seller_totals(items, sellers, reviews, review_fanout))


def performance_columns(totals: DataFrame) -> DataFrame:
    """The columns of :func:`seller_performance`."""
    return totals.select(
        "seller_id",
        F.col("state").alias("seller_state"),
        "total_orders",
        "unique_products",
        "total_revenue",
        "avg_price",
        "avg_review_score",
        "review_count",
    )


SELLER_PERFORMANCE_SQL = f"""
WITH {CLEAN_CTES},
g AS (SELECT s.seller_id, s.state AS seller_state,
             count(DISTINCT i.order_id) AS total_orders,
             count(DISTINCT i.product_id) AS unique_products,
             sum(i.price) AS total_revenue, count(i.price) AS priced_rows,
             sum(r.score) AS score_sum, count(r.score) AS score_n,
             count(r.review_id) AS review_count
      FROM s JOIN i ON s.seller_id = i.seller_id
             LEFT JOIN r ON i.order_id = r.order_id
      GROUP BY 1, 2)
SELECT seller_id, seller_state, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(unique_products AS BIGINT) AS unique_products,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       {sql_ratio("total_revenue", "priced_rows", 2, precision=12)} AS avg_price,
       {sql_ratio("score_sum", "score_n", 2, scale=0, precision=5)} AS avg_review_score,
       CAST(review_count AS BIGINT) AS review_count
FROM g
"""

SELLER_PERFORMANCE_UNFANNED_SQL = f"""
WITH {CLEAN_CTES},
it AS (SELECT s.seller_id, s.state AS seller_state,
              count(DISTINCT i.order_id) AS total_orders,
              count(DISTINCT i.product_id) AS unique_products,
              sum(i.price) AS total_revenue, count(i.price) AS priced_rows
       FROM s JOIN i ON s.seller_id = i.seller_id GROUP BY 1, 2),
so AS (SELECT DISTINCT seller_id, order_id FROM i),
rv AS (SELECT so.seller_id, sum(r.score) AS score_sum, count(r.score) AS score_n,
              count(r.review_id) AS review_count
       FROM so JOIN r ON so.order_id = r.order_id GROUP BY 1)
SELECT it.seller_id, seller_state, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(unique_products AS BIGINT) AS unique_products,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       {sql_ratio("total_revenue", "priced_rows", 2, precision=12)} AS avg_price,
       {sql_ratio("score_sum", "score_n", 2, scale=0, precision=5)} AS avg_review_score,
       CAST(coalesce(review_count, 0) AS BIGINT) AS review_count
FROM it LEFT JOIN rv ON it.seller_id = rv.seller_id
"""


def _seller_ranking_sql(base: str, limit: str) -> str:
    return f"""
WITH b AS ({base})
SELECT seller_id, city AS seller_city, state AS seller_state, total_orders, total_revenue,
       avg_price AS avg_order_value, avg_review_score,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank,
       CAST(percent_rank() OVER (ORDER BY total_revenue ASC NULLS LAST) AS DOUBLE)
         AS revenue_percentile,
       CAST(sum(total_revenue) OVER (ORDER BY total_revenue DESC NULLS FIRST, seller_id
            ROWS UNBOUNDED PRECEDING) AS DECIMAL(20,2)) AS cumulative_revenue
FROM b ORDER BY revenue_rank, seller_id {limit}
"""


_SELLER_BASE_FANNED = (
    SELLER_PERFORMANCE_SQL.replace("s.state AS seller_state", "s.city, s.state")
    .replace("GROUP BY 1, 2)", "GROUP BY 1, 2, 3)")
    .replace("seller_id, seller_state, CAST", "seller_id, city, state, CAST")
)
_SELLER_BASE_UNFANNED = (
    SELLER_PERFORMANCE_UNFANNED_SQL.replace("s.state AS seller_state", "s.city, s.state")
    .replace("ON s.seller_id = i.seller_id GROUP BY 1, 2)", "ON s.seller_id = i.seller_id GROUP BY 1, 2, 3)")
    .replace("it.seller_id, seller_state, CAST", "it.seller_id, city, state, CAST")
)
SELLER_RANKING_SQL = _seller_ranking_sql(_SELLER_BASE_FANNED, "LIMIT 20")
SELLER_RANKING_UNFANNED_SQL = _seller_ranking_sql(_SELLER_BASE_UNFANNED, "")
