"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the machine learns a small vector per term, whose products weigh every
pair of terms in a text: an insult beside the mention of a group counts for more than both alone,
which additive weights cannot say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import WORD, stored

#: Terms are hashed to this many features, of which the most telling ones are used.
FEATURES, USED = 1 << 22, 4_096
#: The machine is fitted on about this many labelled documents at most.
FIT_DOCUMENTS = 20_000
FACTORS = 8
#: Inflected languages vary the ends of words, so their beginnings count as terms too.
PREFIXES = (4, 5, 6)


class Terms(dict):
    """Remembers the hashed features of each word: itself and its beginnings."""

    LIMIT = 150_000

    def __init__(self, used: dict[int, int] | None = None):
        super().__init__()
        self.used = used

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.LIMIT:
            self.clear()
        terms = [word + " "] + [word[:n] for n in PREFIXES if len(word) >= n]
        found = {xxhash.xxh64_intdigest(t) % FEATURES for t in terms}
        if self.used is not None:
            found = {self.used[f] for f in found if f in self.used}
        value = self[word] = tuple(found)
        return value

    def of(self, text: str | None) -> list[int]:
        """Distinct features of a whole text."""
        return list({f for w in set(WORD.findall((text or "").lower())) for f in self[w]})


@dataclass
class Machine:
    """used: feature -> position; bias, weights and factors as fitted."""

    used: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: list[list[int]]) -> np.ndarray:
        """Probability of each row of positions being toxic."""
        at, flat = _flatten(rows)
        return _sigmoid(self.bias + _terms(at, len(rows), self.weights[flat], self.factors[flat])[0])


def _flatten(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.repeat(np.arange(len(rows)), sizes), np.fromiter((f for r in rows for f in r), np.int64, sizes.sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _terms(at: np.ndarray, n: int, w: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the weights and of all pairs' products for each of n rows, and the factors' sums."""
    sums = np.stack([np.bincount(at, v[:, k], n) for k in range(v.shape[1])], 1)
    squares = np.bincount(at, (v * v).sum(1), n)
    return np.bincount(at, w, n) + 0.5 * ((sums * sums).sum(1) - squares), sums


def fit_machine(rows: list[list[int]], toxic: np.ndarray, used: dict[int, int], epochs: int = 40, decay: float = 2e-4) -> Machine:
    """Fit by Adam on small batches; every run gives the same machine."""
    rng, size = np.random.default_rng(7), len(used)
    base = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
    # one array holds the weights (column 0) and the factors
    p = np.concatenate([np.zeros((size, 1)), rng.normal(0, 0.02, (size, FACTORS))], 1)
    m, s, bias, step = np.zeros_like(p), np.zeros_like(p), float(np.log(base / (1 - base))), 0
    for _ in range(epochs if len(rows) else 0):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), 512):
            batch = order[i : i + 512]
            at, flat = _flatten([rows[j] for j in batch])
            value, sums = _terms(at, len(batch), p[flat, 0], p[flat, 1:])
            error = (_sigmoid(bias + value) - toxic[batch]) / len(batch)
            grad = decay * p
            np.add.at(grad, flat, error[at, None] * np.concatenate([np.ones((len(flat), 1)), sums[at] - p[flat, 1:]], 1))
            step += 1
            m, s = 0.9 * m + 0.1 * grad, 0.999 * s + 0.001 * grad * grad
            p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
            bias -= 0.5 * error.sum()
    return Machine(used, bias, p[:, 0], p[:, 1:])


def train(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> Machine:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    About ``fit_documents`` labelled documents at most are used, chosen by a hash of doc_id.  The
    features kept are those whose presence differs most between toxic and other documents.
    Without usable labels every text scores the same low value.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, fit_documents / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms()
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [terms.of(t) for t in batch["text"]]})

    # the chosen labels are bounded by fit_documents, so sending them to every task is safe
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    rows = stored(marked.mapInPandas(features, "toxic int, features array<int>"), "toxicity-features")
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return Machine({}, -3.0, np.zeros(0), np.zeros((0, FACTORS)))
    counts = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("b"), F.sum(1 - F.col("toxic")).alias("g")
    ).where("b + g >= 3")
    rate_b, rate_g = F.col("b") / bad, F.col("g") / good
    middle = (F.col("b") + F.col("g")) / (bad + good)
    z = F.abs(rate_b - rate_g) / F.sqrt(middle * (1 - middle) * (1 / bad + 1 / good) + 1e-12)
    best = counts.where(z > 3.5).orderBy(z.desc(), "feature").limit(USED).select("feature").collect()
    used = {r["feature"]: i for i, r in enumerate(best)}
    wanted = F.array(*(F.lit(f) for f in used)) if used else F.array().cast("array<int>")
    data = rows.select("toxic", F.array_intersect("features", wanted).alias("features")).toPandas()
    found = [[used[f] for f in r] for r in data["features"]]
    return fit_machine(found, data["toxic"].to_numpy(float), used)


def toxicity(text: Column, machine: Machine) -> Column:
    """Score of each whole text, 0 to 1; NULL and empty texts get the score of no terms."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms(machine.used)
        for texts in batches:
            yield pd.Series(machine.scores([terms.of(t) for t in texts]), dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs`` (doc_id, text)."""
    machine = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    machine = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity(F.col("text"), machine) < threshold)
