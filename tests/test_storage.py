"""Stored summaries, snapshots, CSV delivery and the validated loader."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import store
from marketlens.sources import loader
from marketlens.sources.csv import read_csv, write_csv
from marketlens.sources.tables import schema
from tests.conftest import as_rows


def test_failed_refresh_keeps_old_version(spark, scratch):
    def good():
        return spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")

    def bad():
        return spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")

    assert store.materialize(spark, scratch, "s", good, ["k"]) == (2, True)
    assert store.materialize(spark, scratch, "s", bad, ["k"]) == (2, True)
    version, rows, ok = store.refresh(spark, scratch, "s", bad, ["k"])
    assert (version, ok) == (2, False)
    assert store.published_version(spark, scratch, "s") == 1
    assert sorted(store.read_summary(spark, scratch, "s").collect()) == sorted(good().collect())
    version, rows, ok = store.refresh(spark, scratch, "s", good, ["k"])
    assert (version, rows, ok) == (2, 2, True)  # the failed refresh took no number
    assert spark.table("s").count() == 2


def test_duplicate_category_label_is_not_published(spark, data_root, scratch):
    out = {r["summary_name"]: r for r in jobs.materialize_summaries(spark, f"{data_root}/sf0.001", scratch).collect()}
    assert out["monthly_sales"]["published"] and out["seller_performance"]["published"]
    assert not out["category_revenue"]["published"] and out["category_revenue"]["rows_stored"] == 0


def test_csv_round_trip_keeps_text(spark, scratch):
    # made-up review texts with quoted newlines, quotes, a trailing backslash, blanks and emoji
    rows = [
        ("r1", "o1", 5, None, "line1\nline2", None, None),
        ("r2", "o2", None, "", 'said "hi", then \\', None, None),
        ("r3", "o3", 3, "  padded  ", "crlf\r\nnext 😀", None, None),
    ]
    df = spark.createDataFrame(rows, schema("order_reviews"))
    write_csv(df, f"{scratch}/csv", header=[f"h{i}" for i in range(7)])
    got, malformed = read_csv(spark, f"{scratch}/csv", schema("order_reviews"), f"{scratch}/bad")
    assert as_rows(got.collect()) == as_rows(df.collect())
    assert malformed.count() == 0


def test_csv_sets_aside_short_and_long_records(spark, scratch):
    path = f"{scratch}/bad.csv"
    # made-up records, two of them deliberately malformed (too few and too many fields)
    with open(path, "w") as fh:
        fh.write("a,b,c,d,e,f,g\nr1,o1,5,,x,,\nr2,o2\nr3,o3,1,t,m,,,extra\n")
    got, malformed = read_csv(spark, path, schema("order_reviews"), f"{scratch}/q")
    assert [r["review_id"] for r in got.collect()] == ["r1"]
    assert malformed.count() == 2


def test_loader_rejects_each_rule(spark, scratch):
    def df(name, rows):
        fields = schema(name).fieldNames()
        return spark.createDataFrame([tuple(r) + (None,) * (len(fields) - len(r)) for r in rows], schema(name))

    # made-up ids and rows, each breaking one declared rule
    ok_id = "a" * 32
    raw = {
        "product_categories": df("product_categories", [("casa", "home")]),
        "customers": df("customers", [("c" * 32, "u" * 32, "01001", "são paulo", "SP"),
                                      ("d" * 32, "u" * 32, None, None, "ABC")]),
        "sellers": df("sellers", [("s" * 32,)]),
        "products": df("products", [("p" * 32, "casa"), ("q" * 32, "unknown")]),
        "orders": df("orders", [(ok_id, "c" * 32, "delivered"), ("b" * 32, "c" * 32, None)]),
        "order_items": df("order_items", [
            (ok_id, 1, "p" * 32, "s" * 32, None, Decimal("1.00"), Decimal("0.00")),
            (ok_id, 2, "p" * 32, "x" * 32, None, Decimal("1.00"), Decimal("0.00")),
            (ok_id, 3, "p" * 32, "s" * 32, None, Decimal("1.00"), Decimal("0.00")),
            (ok_id, 3, "p" * 32, "s" * 32, None, Decimal("1.00"), Decimal("0.00")),
        ]),
        "order_payments": df("order_payments", []),
        "order_reviews": df("order_reviews", [("r" * 32, ok_id, 0), ("t" * 32, ok_id, None)]),
        "geolocation": df("geolocation", [("01001", Decimal("1"), Decimal("2")), ("01001", Decimal("1"), Decimal("2"))]),
    }
    report = {r["table_name"]: r for r in loader.load_marketplace(spark, raw, scratch).collect()}
    assert report["customers"]["rows_rejected"] == 1
    assert report["orders"]["rows_rejected"] == 1
    assert report["order_items"]["rows_rejected"] == 3
    assert report["order_reviews"]["rows_loaded"] == 1
    assert report["geolocation"]["rows_loaded"] == 2
    assert report["products"]["rows_loaded"] == 2
    products = spark.read.parquet(loader.loaded_path(spark, scratch, "products"))
    assert products.where(F.col("category_name").isNull()).count() == 1
    customers = spark.read.parquet(loader.loaded_path(spark, scratch, "customers")).collect()
    assert customers[0]["zip_code_prefix"] == "01001" and customers[0]["city"] == "são paulo"
    rules = {r["_rule"] for r in spark.read.parquet(loader.rejected_path(spark, scratch, "order_items")).collect()}
    assert rules == {"foreign_key:seller_id", "primary_key"}
    again = {r["table_name"]: r for r in loader.load_marketplace(spark, raw, scratch).collect()}
    assert again == report


@pytest.mark.parametrize("mode", ["fail"])
def test_loader_fail_mode_loads_nothing_of_a_bad_table(spark, data_root, scratch, mode):
    out = {r["table_name"]: r for r in jobs.load_marketplace(spark, f"{data_root}/sf0.001", scratch, on_error=mode).collect()}
    for r in out.values():
        assert r["rows_read"] == r["rows_loaded"] + r["rows_rejected"]
        assert r["rows_loaded"] in (0, r["rows_read"])
