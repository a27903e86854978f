"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one kept per group.

Two unit vectors of cosine c lie ``sqrt(2 - 2c)`` apart.  A vector is compared in its own cell and
visits every other cell whose boundary is no farther than that, so no pair is missed, however the
centres lie: they only decide how much is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import components, merge_labels, stored

#: Vectors that centres are fitted on, at most about this many, and wanted vectors per cell.
FIT_VECTORS = 20_000
PER_CELL = 8_192
#: Most cells; centres are sent to every task, so their size must have a bound.
MOST_CELLS = 4_096
#: Vectors of a cell that one task compares with as many others.
BLOCK = 4_096


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.array(vectors.tolist(), np.float64)
    found /= np.abs(found).max(1, keepdims=True)  # squares of extreme components stay finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means over unit ``vectors``: each centre is the direction of its cell's sum."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)]
    for _ in range(rounds):
        cell = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if they share a label (not NULL) and a length and their cosine, in double
    precision, is at least ``min_cosine``.  NULL and zero vectors and those holding NULL or
    non-finite components link with nothing.  n_links counts the others linked directly,
    component_id is the least vec_id reachable, kept marks one row per group.  Equal vectors are
    compared once and counted as often as they occur.  Other columns are ignored.
    """
    size = F.col("embedding")
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    usable = (
        F.col("label").isNotNull() & size.isNotNull()
        & F.coalesce(F.forall("embedding", real), F.lit(False))
        & F.exists("embedding", lambda x: x != 0)
    )
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    classes = stored(
        given.where(usable).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("dim", F.size("embedding")), "vector-classes",
    )
    n = classes.count()
    sample = classes.where(F.pmod(F.xxhash64("id"), F.lit(max(n, 1))) < FIT_VECTORS).select("dim", "embedding").toPandas()
    cells = min(MOST_CELLS, max(2, math.ceil(n / PER_CELL)))
    centres = {d: fit_centres(_unit(g["embedding"]), cells) for d, g in sample.groupby("dim")}
    reach = math.sqrt(2 - 2 * min_cosine) + 1e-9

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                if dim not in centres:
                    yield rows.assign(cell=0, home=True)
                    continue
                middle = centres[dim]
                near = _unit(rows["embedding"]) @ middle.T
                home = near.argmax(1)
                # distance to the plane between the home centre and another one
                gaps = np.sqrt(np.maximum(2 - 2 * middle @ middle.T, 1e-18))[home]
                visit = near.max(1, keepdims=True) - near <= reach * gaps
                visit[np.arange(len(rows)), home] = True
                row, cell = np.nonzero(visit)
                yield rows.iloc[row].assign(cell=cell, home=home[row] == cell)

    placed = classes.mapInPandas(
        to_cells, classes.select("*", F.lit(0).alias("cell"), F.lit(True).alias("home")).schema
    )
    cell = ["label", "dim", "cell"]
    parts = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    # each vector of the cell's own meets, as x, every block of its vectors as y
    tasks = placed.join(parts, cell).withColumn("own", own).withColumn("other", F.explode(others))
    as_x = tasks.where("home").select(*cell, F.col("own").alias("i"), F.col("other").alias("j"), "id", "copies", "embedding", F.lit(True).alias("x"))
    as_y = tasks.select(*cell, F.col("other").alias("i"), F.col("own").alias("j"), "id", "copies", "embedding", F.lit(False).alias("x"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        unit, ids = _unit(block["embedding"]), block["id"].to_numpy()
        xs, ys = np.flatnonzero(block["x"]), np.flatnonzero(~block["x"])
        nodes, node = np.unique(ids, return_inverse=True)
        copies, label = block["copies"].to_numpy()[ys], np.arange(len(nodes))
        links = np.zeros(len(nodes), np.int64)
        for at in range(0, len(xs), 256):
            rows = xs[at : at + 256]
            near = (unit[rows] @ unit[ys].T >= min_cosine) & (ids[rows][:, None] != ids[ys][None, :])
            links[node[rows]] += near @ copies
            a, b = np.nonzero(near)
            label = merge_labels(label, node[rows[a]], node[ys[b]])
        some = (links > 0) | (label != np.arange(len(nodes)))
        return pd.DataFrame({"id": nodes[some], "n": links[some], "to": nodes[label[some]]})

    found = stored(
        as_x.union(as_y).groupBy(*cell, "i", "j").applyInPandas(compare, "id long, n long, to long"),
        "vector-links",
    )
    root = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")), "vector-groups")
    groups = (
        classes.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(root, F.col("id") == F.col("node"), "left")
        .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "id").alias("component_id"))
    )
    joined = given.withColumn("usable", usable).join(groups.withColumn("usable", F.lit(True)), ["usable", "label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )
