"""The distributed ranking operator against Spark's single-task windows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import SortKey, add_ntiles, add_positions, add_rank_and_running


def _data(spark, n=2000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of the rows share one hot value; a few values are NULL
        v = 1 if i % 3 == 0 else rnd.randint(0, 50)
        if i % 97 == 0:
            v = None
        rows.append((f"k{i:05d}", v, Decimal(rnd.randint(0, 10_000)) / 100))
    return spark.createDataFrame(rows, "k string, v int, amount decimal(12,2)")


def test_positions_equal_row_number_across_many_buckets(spark):
    df = _data(spark)
    got = add_positions(df, [SortKey("v", descending=True)], "k", rows_per_bucket=150)
    w = Window.orderBy(F.desc_nulls_first("v"), "k")
    want = df.withColumn("position", F.row_number().over(w) - 1)
    assert sorted(got.select("k", "position").collect()) == sorted(want.select("k", "position").collect())


@pytest.mark.parametrize("n", [0, 1, 3, 5, 1003])
def test_ntiles_equal_builtin_and_sizes_differ_by_one(spark, n):
    df = _data(spark, n=n)
    got = add_ntiles(df, {"tile": SortKey("v"), "top": SortKey("amount", descending=True)}, "k", 5, total_rows=n)
    want = df.withColumns({
        "tile": F.ntile(5).over(Window.orderBy(F.asc_nulls_last("v"), "k")),
        "top": F.ntile(5).over(Window.orderBy(F.desc("amount"), "k")),
    })
    assert sorted(got.select("k", "tile", "top").collect()) == sorted(want.select("k", "tile", "top").collect())
    if not n:
        return
    sizes = [r["count"] for r in got.groupBy("tile").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_rank_percentile_running_total(spark):
    df = _data(spark, n=800).where(F.col("v").isNotNull())
    got = add_rank_and_running(df, "v", "k", "rk", "pct", "run")
    w_desc = Window.orderBy(F.desc("v"))
    want = df.select(
        "k",
        F.rank().over(w_desc).alias("rk"),
        F.percent_rank().over(Window.orderBy("v")).alias("pct"),
        F.sum("v").over(Window.orderBy(F.desc("v"), "k").rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    g = {r["k"]: (r["rk"], round(r["pct"], 12), int(r["run"])) for r in got.collect()}
    w = {r["k"]: (r["rk"], round(r["pct"], 12), int(r["run"])) for r in want.collect()}
    assert g == w


def test_repartitioning_input_changes_nothing(spark):
    df = _data(spark, n=600)
    a = add_positions(df, [SortKey("amount")], "k", rows_per_bucket=100)
    b = add_positions(df.repartition(7), [SortKey("amount")], "k", rows_per_bucket=100)
    assert sorted(a.select("k", "position").collect()) == sorted(b.select("k", "position").collect())
