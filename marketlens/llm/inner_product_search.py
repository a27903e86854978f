"""Exact top-k search by inner product, over an index of distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it, so that the vectors around a
pivot fall into rings.  Within a ring all distances to the pivot are known up to its width, and the
triangle inequality bounds how near a query can be to any of its vectors, hence how large their
inner product can get.  A query visits the rings from the largest bound downwards, a growing number
at a time, and stops where no bound reaches the k-th score that it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored

#: Vectors that pivots and rings are fitted on, at most about this many.
FIT_VECTORS = 20_000
#: Most pivots, and most rings around one; their distances are sent to every task.
MOST_PIVOTS, MOST_RINGS = 256, 64
#: Wanted vectors per ring, and vectors or queries of a ring that one task compares at once.
PER_RING, BLOCK = 1_024, 4_096
#: Rings that a query visits first; every further time it goes this many times as far.
FIRST_RINGS, FARTHER = 2, 8
#: Largest size of an integer component.
LARGEST = 1 << 26


def to_integers(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component x, in double precision."""
    def whole(x: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
        return scaled.cast("int")

    return F.transform(embedding, whole)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    largest = lambda m: int(np.abs(m).max(initial=0))
    if largest(a) * largest(b) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _squares(a: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer matrices: the same on every machine."""
    return _squares(a)[:, None] + _squares(b) - 2 * products(a, b)


def fit_pivots(vectors: np.ndarray, pivots: int, rounds: int = 5) -> np.ndarray:
    """k-means centres of ``vectors``, rounded to integers."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(pivots, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(vectors, centres).argmin(1)
        sums, sizes = np.zeros(centres.shape), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, vectors)
        means = np.rint(sums / np.maximum(sizes, 1)[:, None]).astype(np.int64)
        centres = np.where(sizes[:, None] > 0, means, centres)
    return centres


def fit_rings(vectors: np.ndarray, pivots: np.ndarray, rings: int) -> list[np.ndarray]:
    """Squared distances that part the vectors around each pivot into equally full rings."""
    away = _distances(vectors, pivots)
    nearest = away.argmin(1)
    cuts = []
    for p in range(len(pivots)):
        own = np.sort(away[nearest == p, p])
        cuts.append(np.unique(own[np.arange(1, rings) * len(own) // rings]) if len(own) else own)
    return cuts


def best_of(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k largest scores of each row; of equal ones, the first columns."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        row, column = np.nonzero(scores >= least[:, None])
    else:
        row, column = np.nonzero(np.ones(scores.shape, bool))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k rows of ``vectors`` (vec_id, embedding)
    with the largest inner products, equal ones by vec_id.

    Components x count as ``floor(scale * x)``, so scores are exact; those beyond 2^26 in size count as
    2^26.  Queries are the rows for which ``is_query`` holds, candidates all rows of another vec_id.
    With fewer than k candidates all are returned.  Rows without a vec_id and vectors that are NULL or
    hold NULL or non-finite components take no part.  Where lengths differ, the shorter vector counts
    as if zeros followed.  Repeated rows count once.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    given = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.coalesce(real, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), to_integers(F.col("embedding"), scale).alias("vector"),
                F.coalesce(is_query, F.lit(False)).alias("is_query")), "integer-vectors",
    )
    n, width = given.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    in_sample = F.pmod(F.xxhash64("vec_id"), F.lit(n)) < FIT_VECTORS
    sample = _matrix(given.where(in_sample).orderBy("vec_id", "vector").select("vector").toPandas()["vector"], width)
    if not len(sample):
        sample = np.zeros((1, width), np.int64)
    pivots = fit_pivots(sample, min(MOST_PIVOTS, math.ceil(math.sqrt(n / PER_RING))))
    cuts = fit_rings(sample, pivots, min(MOST_RINGS, math.ceil(n / PER_RING / len(pivots))))

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _matrix(batch["vector"], width)
            away = _distances(rows, pivots)
            nearest = away.argmin(1)
            distance = away[np.arange(len(rows)), nearest]
            ring = [np.searchsorted(cuts[p], d, "right") for p, d in zip(nearest, distance)]
            yield batch[["vec_id", "vector"]].assign(ring=nearest * MOST_RINGS + ring, distance=distance, square=_squares(rows))

    index = stored(given.mapInPandas(key, "vec_id long, vector array<int>, ring int, distance long, square long"), "pivot-index")
    rings = (
        index.groupBy("ring").agg(F.min("distance").alias("near"), F.max("distance").alias("far"),
                                  F.max("square").alias("square"), F.count(F.lit(1)).alias("n"))
        .orderBy("ring").toPandas()
    )
    numbers = rings["ring"].to_numpy()
    near, far, longest = (np.sqrt(rings[c].to_numpy(np.float64)) for c in ("near", "far", "square"))

    def bounds(queries: np.ndarray) -> np.ndarray:
        """At least the largest inner product of each query with a vector of each ring."""
        away = np.sqrt(_distances(queries, pivots).astype(np.float64))[:, numbers // MOST_RINGS]
        size = np.sqrt(_squares(queries).astype(np.float64))[:, None]
        apart = np.maximum(np.maximum(near - away, away - far), 0)
        bound = np.minimum(size * longest, (size**2 + longest**2 - apart**2) / 2)
        return bound + 1e-9 * (size + longest) ** 2 + 1e-6

    def visits(first: int, end: int):
        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                bound = bounds(_matrix(batch["vector"], width))
                order = np.argsort(-bound, axis=1, kind="stable")[:, first:end]
                least = batch["least"].fillna(-np.inf).to_numpy(np.float64)
                row, column = np.nonzero(np.take_along_axis(bound, order, 1) >= least[:, None])
                yield batch.iloc[row].assign(ring=numbers[order[row, column]])

        return choose

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.assign(said=block["vector"].map(np.ndarray.tobytes)).drop_duplicates(["vec_id", "said"]).sort_values("vec_id")
        ids, rows = block["vec_id"].to_numpy(), _matrix(block["vector"], width)
        found = []
        for at in range(0, len(queries), 256):
            part = queries.iloc[at : at + 256]
            own = part["query_id"].to_numpy()
            scores = products(_matrix(part["vector"], width), rows)
            scores[own[:, None] == ids] = np.iinfo(np.int64).min
            row, column = best_of(scores, k)
            least = part["least"].astype(np.float64).fillna(-np.inf).to_numpy()
            enough = scores[row, column] >= (least - 1e-15 * np.abs(least))[row]  # of large scores, more than enough
            row, column = row[enough], column[enough]
            found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": scores[row, column]}))
        found = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return found[found["query_id"] != found["vec_id"]]

    queries = given.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    best, first, end = None, 0, FIRST_RINGS
    while first < len(rings):
        least = queries.withColumn("least", F.lit(None).cast("long")) if best is None else queries.join(
            best.where(F.col("rank") == k).select("query_id", F.col("score").alias("least")), "query_id", "left"
        )
        chosen = stored(least.mapInPandas(visits(first, end), "query_id long, vector array<int>, least long, ring int"), "ring-visits")
        sizes = chosen.groupBy("ring").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("shares"))
        sizes = stored(sizes.join(spark.createDataFrame(rings[["ring", "n"]]), "ring").select("ring", "shares", parts.alias("parts")), "ring-sizes")
        if sizes.isEmpty():
            break
        # each share of a ring's queries meets each part of its vectors
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        own = lambda column, count: F.pmod(F.xxhash64(column), count).cast("int")
        asked = chosen.join(sizes, "ring").withColumn("share", own("query_id", "shares")).withColumn("part", every("parts"))
        held = index.join(sizes, "ring").withColumn("part", own("vec_id", "parts")).withColumn("share", every("shares"))
        block = ["ring", "share", "part"]
        asked = asked.select("query_id", "vector", "least", *(F.col(c).alias(c) for c in block))
        held = held.select("vec_id", "vector", *(F.col(c).alias(c) for c in block))
        found = asked.groupBy(*block).cogroup(held.groupBy(*block)).applyInPandas(compare, "query_id long, vec_id long, score long")
        if best is not None:
            found = found.union(best.drop("rank"))
        best = stored(found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k), "best-products")
        first, end = end, end * FARTHER
    if best is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return best.select("query_id", "rank", "vec_id", "score")
