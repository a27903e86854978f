"""Global ranking, quintiles and running totals without a single-task window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.  That is fine
for a few hundred months or categories but not for millions of customers or sellers.  The
operators here give the same numbers with the work spread over the cluster:

1. Take as many buckets ``b`` as the cluster runs tasks at once (or as ``rows_per_bucket`` asks).
2. Sample the sort keys (a bounded sample, ``b * oversample`` rows) and take ``b - 1``
   boundary tuples from it.  The boundaries become a literal bucket expression (a balanced
   tree of comparisons), so a bucket is a pure function of the row and stays the same when a
   lost task is recomputed.
3. Count rows (and sum a value) per bucket: ``b`` small rows reach the driver and become
   literal prefix offsets.
4. A window partitioned by bucket numbers rows inside each bucket; adding the bucket's offset
   gives the exact global position.

The sort always ends with a unique tie-breaker column, so positions are a total order even
when one value holds a third of all rows: a hot value simply spans several buckets.
NULL sorts as the largest value (ascending: last; descending: first).

Callers should pass a DataFrame that is cheap to re-read (checkpointed or written), because it
is scanned a few times: count, sample, bucket totals, final numbering.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

OVERSAMPLE = 40


@dataclass(frozen=True)
class SortKey:
    """One sort column; NULL is the largest value."""

    column: str
    descending: bool = False


def _numeric_key(df: DataFrame, key: SortKey) -> tuple[Column, Column]:
    """(null flag, numeric value) whose ascending order is the key's requested order."""
    c = F.col(key.column)
    dtype = df.schema[key.column].dataType
    if isinstance(dtype, (TimestampNTZType, TimestampType, DateType)):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        c = (c.cast("timestamp_ntz") - epoch).cast("decimal(20,6)")
    if isinstance(dtype, StringType):
        if key.descending:
            raise ValueError("descending text keys are not supported; order by a number")
        flag = F.when(F.col(key.column).isNull(), 1).otherwise(0)
        return flag, F.coalesce(c, F.lit(""))
    if key.descending:
        flag = F.when(F.col(key.column).isNull(), 0).otherwise(1)
        value = -F.coalesce(c, F.lit(0))
    else:
        flag = F.when(F.col(key.column).isNull(), 1).otherwise(0)
        value = F.coalesce(c, F.lit(0))
    return flag, value


def _lex_ge(cols: list[Column], bound: tuple) -> Column:
    """Row tuple >= bound tuple, lexicographically (no NULLs in either)."""
    expr = cols[-1] >= F.lit(bound[-1])
    for c, b in zip(reversed(cols[:-1]), reversed(bound[:-1])):
        expr = (c > F.lit(b)) | ((c == F.lit(b)) & expr)
    return expr


def _bucket_expr(cols: list[Column], bounds: list[tuple], lo: int, hi: int) -> Column:
    """Number of bounds in ``bounds[lo:hi]`` that are <= the row, plus ``lo`` (binary tree)."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(
        _lex_ge(cols, bounds[mid]), _bucket_expr(cols, bounds, mid + 1, hi)
    ).otherwise(_bucket_expr(cols, bounds, lo, mid))


def _boundaries(sample: list[tuple], n_buckets: int) -> list[tuple]:
    """Distinct, evenly spaced tuples of the sorted sample that part ``n_buckets`` buckets."""
    sample, step = sorted(sample), len(sample) / n_buckets
    return sorted({sample[int(i * step)] for i in range(1, n_buckets) if int(i * step) < len(sample)})


def add_positions(
    df: DataFrame,
    keys: list[SortKey],
    tiebreak: str,
    pos_col: str = "position",
    running_sum: str | None = None,
    running_col: str = "running_total",
    rows_per_bucket: int | None = None,
    total_rows: int | None = None,
) -> DataFrame:
    """Add the 0-based global position of each row in the order ``keys, tiebreak``.

    With ``running_sum``, also add ``running_col``: the sum of that column over all rows up to
    and including this one in the same order (a ``ROWS UNBOUNDED PRECEDING`` frame).
    ``tiebreak`` must be unique and non-NULL.
    """
    n = df.count() if total_rows is None else total_rows
    parts = [_numeric_key(df, k) for k in keys]
    key_cols: list[Column] = [c for pair in parts for c in pair] + [F.col(tiebreak)]
    names = [f"__k{i}" for i in range(len(key_cols))]
    keyed = df.withColumns(dict(zip(names, key_cols)))
    kcols = [F.col(c) for c in names]

    n_buckets = df.sparkSession.sparkContext.defaultParallelism
    if rows_per_bucket:
        n_buckets = max(1, math.ceil(n / rows_per_bucket))
    fraction = min(1.0, n_buckets * OVERSAMPLE / max(n, 1))
    sample = keyed.sample(fraction=fraction, seed=17).select(*names).collect()
    bounds = _boundaries([tuple(r) for r in sample], n_buckets)
    bucketed = keyed.withColumn("__bucket", _bucket_expr(kcols, bounds, 0, len(bounds)))

    aggs = [F.count(F.lit(1)).alias("n")]
    if running_sum is not None:
        aggs.append(F.sum(running_sum).alias("s"))
    totals = {r["__bucket"]: r for r in bucketed.groupBy("__bucket").agg(*aggs).collect()}
    size = max(totals) + 1 if totals else 1
    count_offsets, sum_offsets = [], []
    acc_n, acc_s = 0, Decimal(0)
    for b in range(size):
        count_offsets.append(acc_n)
        sum_offsets.append(acc_s)
        if b in totals:
            acc_n += totals[b]["n"]
            if running_sum is not None and totals[b]["s"] is not None:
                acc_s += Decimal(totals[b]["s"])

    w = Window.partitionBy("__bucket").orderBy(*kcols)
    offset = F.element_at(F.array(*[F.lit(o) for o in count_offsets]), F.col("__bucket") + 1)
    out = bucketed.withColumn(pos_col, offset + F.row_number().over(w) - 1)
    if running_sum is not None:
        dtype = df.schema[running_sum].dataType.simpleString()
        before = F.element_at(
            F.array(*[F.lit(s).cast(dtype) for s in sum_offsets]), F.col("__bucket") + 1
        )
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(running_col, before + F.sum(running_sum).over(frame))
    return out.drop(*names, "__bucket")


def add_ntiles(
    df: DataFrame, scores: dict[str, SortKey], tiebreak: str, tiles: int, total_rows: int
) -> DataFrame:
    """Add, for each name in ``scores``, ``NTILE(tiles)`` over the global order of its key and
    then ``tiebreak`` (unique and non-NULL).

    The tiles follow from ``tiles - 1`` exact cuts, so the table is never sorted as a whole:
    rows are counted per bucket, and only the buckets that hold a cut are numbered.
    """
    q, r = divmod(total_rows, tiles)
    starts = [p for p in (t * q + min(t, r) for t in range(1, tiles)) if p < total_rows]
    cols = {name: [*_numeric_key(df, key), F.col(tiebreak)] for name, key in scores.items()}
    n_buckets = df.sparkSession.sparkContext.defaultParallelism
    fraction = min(1.0, n_buckets * OVERSAMPLE / max(total_rows, 1))
    named = [F.struct(*(c.alias(f"k{i}") for i, c in enumerate(cols[s]))).alias(s) for s in scores]
    sample = df.sample(fraction=fraction, seed=17).select(*named).collect()
    buckets = {}
    for name in scores:
        bounds = _boundaries([tuple(row[name]) for row in sample], n_buckets)
        buckets[name] = _bucket_expr(cols[name], bounds, 0, len(bounds))
    each = F.array(*(F.struct(F.lit(s).alias("score"), b.alias("bucket")) for s, b in buckets.items()))
    counts = df.select(F.explode(each).alias("at")).groupBy("at.score", "at.bucket").count().collect()

    tile_cols = {}
    for name in scores:
        holding, before = [], 0
        for row in sorted(c for c in counts if c["score"] == name):
            after = before + row["count"]
            holding += [(row["bucket"], p - before + 1) for p in starts if before <= p < after]
            before = after
        cuts = []
        if holding:
            keys = [f"k{i}" for i in range(len(cols[name]))]
            inside = df.select(*(c.alias(k) for c, k in zip(cols[name], keys)), buckets[name].alias("bucket"))
            place = F.row_number().over(Window.partitionBy("bucket").orderBy(*keys))
            is_cut = reduce(or_, [(F.col("bucket") == b) & (F.col("place") == p) for b, p in holding])
            found = inside.where(F.col("bucket").isin([b for b, _ in holding])).withColumn("place", place)
            cuts = sorted(tuple(c) for c in found.where(is_cut).select(*keys).collect())
        tile_cols[name] = (_bucket_expr(cols[name], cuts, 0, len(cuts)) + 1).cast("int")
    return df.withColumns(tile_cols)


def add_rank_and_running(
    df: DataFrame,
    value: str,
    tiebreak: str,
    rank_col: str,
    percentile_col: str,
    running_col: str,
    total_rows: int | None = None,
) -> DataFrame:
    """Rank by ``value`` descending (ties share, with gaps), percent rank by ``value``
    ascending, and the running sum of ``value`` descending with ``tiebreak`` ascending.

    Equal values are found by an aggregation on the value (partial aggregation first, so a
    hot value costs nothing extra) joined back; a join on a skewed value is split by adaptive
    execution.
    """
    n = df.count() if total_rows is None else total_rows
    pos = "__pos"
    ordered = add_positions(
        df, [SortKey(value, descending=True)], tiebreak, pos_col=pos,
        running_sum=value, running_col=running_col, total_rows=n,
    ).checkpoint(eager=True)  # read twice below
    ties = ordered.groupBy(value).agg(F.min(pos).alias("__first"), F.count(F.lit(1)).alias("__ties"))
    joined = ordered.join(ties, ordered[value].eqNullSafe(ties[value]), "inner").drop(ties[value])
    below = F.lit(n) - F.col("__first") - F.col("__ties")
    pct = F.lit(0.0) if n <= 1 else below.cast("double") / F.lit(float(n - 1))
    return joined.withColumns(
        {rank_col: (F.col("__first") + 1).cast("int"), percentile_col: pct}
    ).drop(pos, "__first", "__ties")
