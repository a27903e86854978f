"""Top-k search against all inner products.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import inner_product_search as search


def all_products(rows: list[tuple], queries: list[int], k: int) -> list[tuple]:
    whole = {i: np.floor(64 * np.array(v)).astype(int).tolist() for i, v in rows}
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("per_ring", [20, search.PER_RING])
def test_top_products_equal_brute_force(spark, monkeypatch, per_ring):
    monkeypatch.setattr(search, "PER_RING", per_ring)
    monkeypatch.setattr(search, "BLOCK", 30)
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 8)) * 3
    vectors = centres[np.arange(500) % 6] + rng.normal(scale=0.2, size=(500, 8))
    vectors[100:260] = vectors[100]  # many equal scores
    vectors[300:310] *= 40  # and a few far larger ones
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("inf")] * 8), (903, [float("nan")] * 8), (None, [1.0] * 8)]
    given = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:7]], "vec_id long, embedding array<double>, score int")
    got = search.top_products(given, F.col("vec_id") % 20 == 0, k=5)
    assert sorted(map(tuple, got.collect())) == all_products(rows, range(0, 500, 20), 5)


def test_few_short_and_extreme_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0]), (2, []), (3, [1e300, 0.0]), (4, [-1e300, -1e300])]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in search.top_products(given, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 3, 64 << 26), (0, 2, 1, 4096), (0, 3, 2, 0), (0, 4, 4, -(192 << 26))]
    assert search.top_products(given.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0
    assert search.top_products(given, F.col("vec_id") == 7).count() == 0
    assert search.top_products(given.limit(0), F.col("vec_id") == 0).count() == 0
