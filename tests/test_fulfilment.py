"""Payment, delivery, basket and regression reports on small made-up rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal

from marketlens.plans.baskets import bought_together
from marketlens.plans.fulfilment import delivery_delays, payment_mix, payment_reconciliation, shipping_lanes
from marketlens.plans.workload import statement_regressions
from marketlens.sources.tables import schema
from tests.conftest import as_rows

MAY, JUNE = datetime(2018, 5, 1), datetime(2018, 6, 1)


def _order(order_id, bought, status="delivered", arrived=None, estimated=None):
    return (order_id, "c", status, bought, None, None, arrived, estimated)


def test_payment_mix(spark):
    orders = [_order("a ", datetime(2018, 5, 31, 23, 59)), _order("b", datetime(2018, 5, 2)), _order("c", None)]
    payments = [
        ("a", 1, "card", 3, Decimal("10.00")), ("a ", 1, "card", 3, Decimal("10.00")), ("a", 2, "card", 0, Decimal("5.00")),
        ("b", 1, "card", 2, Decimal("1.50")), ("b", 2, None, None, None), ("c", 1, "card", 1, Decimal("9.00")), ("x", 1, "card", 1, Decimal("9.00")),
    ]
    got = payment_mix(spark.createDataFrame(payments, schema("order_payments")), spark.createDataFrame(orders, schema("orders")))
    assert dict(got.dtypes) == {"month": "timestamp_ntz", "payment_type": "string", "order_count": "bigint", "revenue": "decimal(20,2)", "mean_installments": "decimal(12,2)"}
    assert as_rows(got.collect()) == as_rows([(MAY, "card", 2, 16.5, 1.67), (MAY, None, 1, None, None)])


def test_delivery_delays(spark):
    day = lambda d, h=0: datetime(2018, 6, d, h)
    orders = [
        _order("a", day(1), arrived=day(9, 1), estimated=day(5, 23)), _order("b", day(2), arrived=day(8), estimated=day(7)),
        _order("c", day(3), arrived=day(7, 20), estimated=day(7)), _order("d", day(3), "shipped", day(20), day(7)), _order("e", day(3), arrived=day(9)),
    ]
    items = [(o, i, "p", s, None, Decimal(1), Decimal(1)) for o, i, s in [("a", 1, "s1"), ("a", 2, "s2"), ("a", 3, "s3"), ("b", 1, "s1 "), ("c", 1, "s1"), ("d", 1, "s1"), ("e", 1, "s1"), ("b", 2, "unknown")]]
    sellers = [("s1", None, None, " sp"), ("s2", None, None, "SP "), ("s3", None, None, None)]
    got = delivery_delays(*(spark.createDataFrame(r, schema(t)) for r, t in ((orders, "orders"), (items, "order_items"), (sellers, "sellers"))))
    assert dict(got.dtypes) == {"seller_state": "string", "month": "timestamp_ntz", "delivered_orders": "bigint", "late_pct": "decimal(5,1)", "median_delay_days": "decimal(10,1)"}
    assert as_rows(got.collect()) == as_rows([("SP", JUNE, 3, 66.7, 2.5), (None, JUNE, 1, 100.0, 4.0)])


def _items(spark, rows):
    """Rows of (order, number, product, seller, price, freight)."""
    money = lambda v: None if v is None else Decimal(v)
    return spark.createDataFrame([(*r[:4], None, money(r[4]), money(r[5])) for r in rows], schema("order_items"))


def test_payment_reconciliation(spark):
    orders = spark.createDataFrame([_order(o, None) for o in ("even", "short ", "unpaid", "gift", "empty")], schema("orders"))
    items = _items(spark, [
        ("even", 1, "p", "s", "9.00", "1.00"), ("even ", 1, "p", "s", "9.00", "1.00"), ("even", 2, "p", "s", "5.00", "0.00"),
        ("short", 1, "p", "s", "3.00", "0.01"), ("unpaid", 1, "p", "s", "2.00", "0.00"), ("empty", 1, "p", "s", None, "4.00"), ("other", 1, "p", "s", "1.00", "0.00"),
    ])
    paid = [("even", 1, "card", 1, Decimal(7)), ("even", 2, "card", 1, Decimal(8)), ("short", 1, "card", 1, Decimal(3)), ("gift", 1, "voucher", 1, Decimal(6)), ("empty", 1, None, None, None)]
    got = payment_reconciliation(orders, items, spark.createDataFrame(paid, schema("order_payments")))
    assert [t for _, t in got.dtypes] == ["string", "string"] + ["decimal(20,2)"] * 3
    assert as_rows(got.collect()) == as_rows([("short", "delivered", 3.01, 3.0, -0.01), ("unpaid", "delivered", 2.0, 0.0, -2.0), ("gift", "delivered", 0.0, 6.0, 6.0)])


def test_bought_together(spark):
    items = _items(spark, [(o, n, p, "s", "1.00", "0.00") for n, (o, p) in enumerate(
        [("a", "x"), ("a", "x "), ("a", "y"), ("b", "x"), ("b", "y"), ("b", "z"), ("c", "x"), ("d", "w")])])
    got = bought_together(items)
    assert [t for _, t in got.dtypes] == ["string"] * 2 + ["bigint"] * 3 + ["double"]
    assert as_rows(got.collect()) == as_rows([("x", "y", 2, 3, 2, 4 / 3), ("x", "z", 1, 3, 1, 4 / 3), ("y", "z", 1, 2, 1, 2.0)])


def test_shipping_lanes(spark):
    orders = [("a", "c1") + (None,) * 6, ("b ", "c2") + (None,) * 6]
    customers = [("c1", "u", "00002", "x", "rj "), ("c2", "u", "00009", "x", "RJ")]
    sellers = [("s1", "00001", "x", "SP"), ("s2", "00002", "x", None)]
    # two points on the equator, 90 degrees apart: a quarter of the way around
    points = [("00001", 0, 0), ("00001", 0, 0), ("00001", 50, 9), ("00002", 0, 89), ("00002", 0, 91)]
    frames = [(orders, "orders"), (customers, "customers"), (sellers, "sellers"), ([(z, Decimal(a), Decimal(o), None, None) for z, a, o in points], "geolocation")]
    items = _items(spark, [("a", 1, "p", "s1", "1.00", "1.00"), ("a", 2, "p", "s1 ", "1.00", "2.01"), ("a", 3, "p", "s2", "1.00", "5.00"), ("b", 1, "p", "s1", "1.00", "7.00")])
    got = shipping_lanes(items, *(spark.createDataFrame(r, schema(t)) for r, t in frames))
    assert [t for _, t in got.dtypes] == ["string", "string", "bigint", "double", "decimal(12,2)"]
    assert as_rows(got.collect()) == as_rows([("SP", "RJ", 2, 6371 * math.pi / 2, 1.51), (None, "RJ", 1, 0.0, 5.0)])


def test_statement_regressions(spark):
    end, rows = datetime(2019, 12, 31, 12), []
    for query, before, after in (("slower", 2, 3), ("same", 2, 2), ("from nothing", 0, 1), ("faster", 3, 2)):
        rows += [(query, end - timedelta(days=7), before)] * 6 + [(query, end, after)] * 6
    rows += [("slower", end - timedelta(days=14), 999), ("rare", end, 9)]
    lines = [(k, ts, "s", "d", "u", q, None, Decimal(ms), 1, 0, 0, 0, 0) for k, (q, ts, ms) in enumerate(rows)]
    got = statement_regressions(spark.createDataFrame(lines + lines[:3], schema("query_log")))
    assert [t for _, t in got.dtypes] == ["string", "bigint", "bigint", "decimal(20,2)", "decimal(20,2)", "decimal(20,1)"]
    assert as_rows(got.collect()) == as_rows([("slower", 6, 6, 2.0, 3.0, 50.0), ("from nothing", 6, 6, 0.0, 1.0, None)])
