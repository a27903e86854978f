"""Small hand-built marketplace with ties, month gaps, NULLs and review fan-out.

All ids and values are made up for the test."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marketlens.functions.exprs import pretty_size
from marketlens.operators import layout
from marketlens.plans import  summaries
from marketlens.sources.tables import schema


@pytest.fixture(scope="module")
def shop(spark):
    def df(name, rows):
        fields = schema(name).fieldNames()
        full = [tuple(r) + (None,) * (len(fields) - len(r)) for r in rows]
        return spark.createDataFrame(full, schema(name))

    ts = datetime.fromisoformat
    return {
        "product_categories": df("product_categories", [("casa", "home"), ("jogos", None)]),
        "products": df("products", [("p1", "casa"), ("p2", "casa"), ("p3", "jogos"), ("p4", None), ("p5", "casa")]),
        "sellers": df("sellers", [("s1",), ("s2",), ("s3",)]),
        "customers": df("customers", [("c1", "u1"), ("c2", "u1"), ("c3", "u2"), ("c4", "u3"), ("c5", "u4"), ("c6", "u2")]),
        "orders": df("orders", [
            ("o1", "c1", "delivered", ts("2017-10-15 00:30:00")),
            ("o2", "c2", "delivered", ts("2018-01-03 01:00:00")),
            ("o3", "c3", "delivered", ts("2017-11-30 23:00:00")),
            ("o4", "c4", "canceled", ts("2017-11-30 00:00:00")),
            ("o5", "c5", "shipped", None),
            ("o6", "c6", "created", ts("2020-01-01 00:00:00")),
        ]),
        "order_items": df("order_items", [
            ("o1", 1, "p1", "s1", None, D("100.00"), D("10.00")),
            ("o1", 2, "p2", "s1", None, D("50.00"), D("5.00")),
            ("o2", 1, "p2", "s2", None, D("50.00"), D("5.00")),
            ("o3", 1, "p3", "s2", None, D("30.00"), D("3.01")),
            ("o4", 1, "p4", "s2", None, D("20.00"), D("2.00")),
            ("o5", 1, "p5", "s2", None, D("0.00"), D("1.00")),
        ]),
        "order_reviews": df("order_reviews", [("r1", "o1", 5), ("r2", "o1", 2), ("r3", "o2", None), ("r4", "o3", 4)]),
    }


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_monthly_sales_mean_per_item(shop):
    got = rows(summaries.monthly_sales(shop["orders"], shop["order_items"]).orderBy("month"), "avg_order_value")
    assert got == [(D("82.50"),), (D("27.51"),), (D("55.00"),)]


def test_category_revenue(shop):
    got = rows(summaries.category_revenue(shop["order_items"], shop["products"], shop["product_categories"]),
               "category", "order_count", "unique_products", "unique_sellers", "total_revenue",
               "avg_product_price", "revenue_share_pct")
    assert sorted(got, key=repr) == sorted([
        ("home", 3, 3, 2, D("200.00"), D("50.00"), D("80.00")),
        ("jogos", 1, 1, 1, D("30.00"), D("30.00"), D("12.00")),
        (None, 1, 1, 1, D("20.00"), D("20.00"), D("8.00")),
    ], key=repr)


def test_seller_performance_fans_out_reviews(shop):
    cols = ("seller_id", "total_orders", "unique_products", "total_revenue", "avg_price", "avg_review_score", "review_count")
    got = rows(summaries.seller_performance(shop["order_items"], shop["sellers"], shop["order_reviews"]).orderBy("seller_id"), *cols)
    assert got == [("s1", 1, 2, D("300.00"), D("75.00"), D("3.50"), 4), ("s2", 4, 4, D("100.00"), D("25.00"), D("4.00"), 2)]
    unfanned = summaries.seller_performance(shop["order_items"], shop["sellers"], shop["order_reviews"], review_fanout=False)
    got = rows(unfanned.orderBy("seller_id"), *cols)
    assert got == [("s1", 1, 2, D("150.00"), D("75.00"), D("3.50"), 2), ("s2", 4, 4, D("100.00"), D("25.00"), D("4.00"), 2)]


def test_size_texts(spark):
    texts = {
        0: "0 bytes", 10239: "10239 bytes", 10240: "10 kB", 15_000: "15 kB", -20480: "-20 kB",
        10 * 1024**2: "10 MB", 25 * 1024**3: "25 GB", None: None,
    }
    sizes = spark.createDataFrame([(n,) for n in texts], "size long")
    assert dict(rows(sizes.select("size", pretty_size(F.col("size")).alias("text")), "size", "text")) == texts


def test_column_profile(spark, shop, scratch):
    shop["order_reviews"].select("review_id", "score").write.parquet(f"{scratch}/reviews")
    assert set(map(tuple, layout.column_profile(spark, f"{scratch}/reviews", "profile_of_reviews").collect())) == {
        ("review_id", 0, 4, "r1", "r4"), ("score", 1, 3, "2", "5"),
    }
