"""Reports over a small shop with every expected row written out.  All ids and values are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest
from marketlens.operators import layout
from marketlens.operators.ranking import SortKey
from marketlens.sources import loader
from marketlens.sources.tables import SHOP_TABLES, schema, table_path

day = datetime.fromisoformat


def table(spark, name, rows):
    fields = schema(name).fieldNames()
    return spark.createDataFrame([tuple(r) + (None,) * (len(fields) - len(r)) for r in rows], schema(name))


def write_shop(spark, folder, **rows):
    for name in SHOP_TABLES:
        table(spark, name, rows.get(name, [])).write.parquet(table_path(folder, name))


@pytest.fixture(scope="module")
def sales(spark):
    """Ten persons p0 .. p9; pN buys N // 2 + 1 times, for 10 each, lastly on day N + 1 of May 2018."""
    customers, orders, items = [], [], []
    for n in range(10):
        for k in range(n // 2 + 1):
            i = f"{n}-{k}"
            customers.append((f"c{i}", f"p{n}"))
            orders.append((f"o{i}", f"c{i}", "delivered", day(f"2018-05-{n + 1:02} 12:00:00") if k == 0 else day("2018-04-01 00:00:00")))
            items.append((f"o{i}", 1, "x", "s", None, D("9.00"), D("1.00")))
    return [table(spark, name, rows) for name, rows in (("orders", orders), ("order_items", items), ("customers", customers))]


def test_filtered_copy_is_in_order(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 3), ("c", None), ("d", 3)], "id string, n int")
    got = layout.filtered_copy(rows, f"{scratch}/copy", [SortKey("n", descending=True)], "id").collect()
    assert sorted((r["position"], r["id"], r["n"]) for r in got) == [(1, "c", None), (2, "b", 3), (3, "d", 3), (4, "a", 1)]


def test_quoted_newlines_load_in_every_table(spark, scratch):
    """A line break inside a quoted city, in a delivery whose other files have none."""
    ids = {c: c * 32 for c in "cu"}
    files = {}
    for name in SHOP_TABLES:
        files[name] = f"{scratch}/{name}.csv"
        record = f'{ids["c"]},{ids["u"]},01001,"são\npaulo, ""centro""",SP\n' if name == "customers" else ""
        with open(files[name], "w", newline="") as file:
            file.write(",".join(schema(name).fieldNames()) + "\n" + record)
    report = {r["table_name"]: tuple(r)[1:] for r in loader.import_csv(spark, files, f"{scratch}/loaded").collect()}
    assert report.pop("customers") == (1, 0, 0, 1, 0)
    assert set(report.values()) == {(0, 0, 0, 0, 0)}
    loaded = spark.read.parquet(loader.loaded_path(spark, f"{scratch}/loaded", "customers")).collect()
    assert [r["city"] for r in loaded] == ['são\npaulo, "centro"']
