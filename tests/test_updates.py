"""Summaries updated by deliveries against a full computation.  All ids and values are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest

from marketlens.plans import summaries, updates
from marketlens.sources import fs
from tests.conftest import as_rows
from tests.test_report_rows import table

day = datetime.fromisoformat


def test_deliveries_add_up_to_a_full_computation(spark, scratch, monkeypatch):
    make = lambda **rows: {t: table(spark, t, rows.get(t, [])) for t in updates.TABLES}
    item = lambda order, n, product, seller, price: (order, n, product, seller, None, D(price), D("1.00"))
    products = table(spark, "products", [("p1", "casa"), ("p2", "jogos"), ("p3", None), ("p4", "lar")])
    categories = table(spark, "product_categories", [("casa", "home"), ("lar", "home"), ("jogos", None)])
    sellers = table(spark, "sellers", [("s1", None, None, "SP"), ("s2", None, None, None)])
    first = make(
        orders=[("o1", "c1", "delivered", day("2018-01-05 00:00:00")), ("o2", "c2", "delivered", day("2018-02-05 00:00:00")), ("o3", "c3", None, None)],
        order_items=[item("o1", 1, "p1", "s1", "5.00"), item("o1 ", 2, "p2", "s1", "7.00"), item("o2", 1, "p1", "s2", "5.00"),
                     item("o3", 1, "p3", "s2", "2.00"), item("o5", 1, "p4", "s2", "3.00"), item("o9", 1, "p9", "s9", "9.00")],
        order_reviews=[("r1", "o1", 4)],
    )
    late = make(  # an order whose item came before it, a second review of an old order, a repeated row
        orders=[("o4", "c1", "created", day("2018-03-01 00:00:00")), ("o5", "c5", "created", day("2018-03-02 00:00:00"))],
        order_items=[item("o4", 1, "p2", "s1", "8.00"), item("o1", 1, "p1", "s1", "5.00")], order_reviews=[("r2", "o1", 1)],
    )
    given = products, categories, sellers
    assert updates.apply_arrivals(spark, scratch, first, *given) == ["2018-01", "2018-02", "undated", "waiting"]

    # an update that is stopped before it is published leaves the old version in place
    def stopped(*_):
        raise OSError("stopped")

    with monkeypatch.context() as context:
        context.setattr(fs, "touch", stopped)
        with pytest.raises(OSError):
            updates.apply_arrivals(spark, scratch, late, *given)
    assert list(updates.versions(spark, scratch)) == [1]
    for _ in range(2):  # delivered again after the stop, and once more
        assert updates.apply_arrivals(spark, scratch, late, *given) == ["2018-01", "2018-03", "waiting"]

    whole = {t: first[t].union(late[t]) for t in updates.TABLES}
    full = {
        "monthly_sales": summaries.monthly_sales(whole["orders"], whole["order_items"]),
        "category_revenue": summaries.category_revenue(whole["order_items"], products, categories),
        "seller_performance": summaries.seller_performance(whole["order_items"], sellers, whole["order_reviews"]),
    }
    for name, want in full.items():
        assert as_rows(updates.read_summary(spark, scratch, name).select(want.columns).collect()) == as_rows(want.collect()), name
    changed = {(r["summary_name"], r["summary_key"]): r["changed"] for r in updates.changed_rows(spark, scratch).collect()}
    assert changed["monthly_sales", "2018-03"] and not changed["monthly_sales", "2018-01"]
    assert changed["seller_performance", "s1"] and not changed["seller_performance", "s2"]


def test_a_delivery_is_stored_beside_older_rows_and_later_merged(spark, scratch, monkeypatch):
    make = lambda **rows: {t: table(spark, t, rows.get(t, [])) for t in updates.TABLES}
    given = table(spark, "products", [("p1", "casa")]), table(spark, "product_categories", []), table(spark, "sellers", [("s1", None, None, "SP")])
    first = make(
        orders=[(o, "c1", "delivered", day("2018-01-05 00:00:00")) for o in ("o1", "o2")],
        order_items=[(o, 1, "p1", "s1", None, D("5.00"), D("1.00")) for o in ("o1", "o2")],
    )
    review = make(order_reviews=[("r1", "o1", 4)])
    stored = lambda path: spark.read.schema("part string, attempt string").parquet(f"{scratch}/{path}")
    updates.apply_arrivals(spark, scratch, first, *given)
    sales = stored("sums/sales").count()
    assert updates.apply_arrivals(spark, scratch, review, *given) == ["2018-01"]
    # a review neither writes the items of its month again nor sums their sales again
    assert stored("rows/order_items").count() == 2 and stored("sums/sales").count() == sales

    monkeypatch.setattr(updates, "MOST_FOLDERS", 1)
    updates.apply_arrivals(spark, scratch, review, *given)
    newest = list(updates.versions(spark, scratch).values())[-1]
    assert {t: stored(f"rows/{t}").where(f"attempt = '{newest}'").count() for t in updates.TABLES} == {"orders": 2, "order_items": 2, "order_reviews": 1}
    seller = updates.read_summary(spark, scratch, "seller_performance").first()
    assert (seller["total_orders"], seller["total_revenue"], seller["review_count"]) == (2, D("10.00"), 1)


@pytest.mark.parametrize("fails", [False, True])
def test_stored_orders_are_read_once_per_delivery(spark, scratch, monkeypatch, fails):
    """Items and reviews find their months in one lookup, which is released also if a write fails."""
    given = (table(spark, t, []) for t in ("products", "product_categories", "sellers"))
    arrived = {t: table(spark, t, []) for t in updates.TABLES} | {"orders": table(spark, "orders", [("o1", "c1", None, None)])}
    plans, write = {}, updates._write_parts

    def watched(rows, folder, attempt):
        plans[folder.removeprefix(f"{scratch}/")] = rows._jdf.queryExecution().executedPlan().toString()
        if fails and folder.endswith("order_reviews"):
            raise OSError("stopped")
        return write(rows, folder, attempt)

    monkeypatch.setattr(updates, "_write_parts", watched)
    if fails:
        with pytest.raises(OSError):
            updates.apply_arrivals(spark, scratch, arrived, *given)
    else:
        updates.apply_arrivals(spark, scratch, arrived, *given)
    assert all("InMemoryTableScan" in plans[f"rows/{t}"] for t in ("order_items", "order_reviews"))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
