"""Load the nine raw shop tables into typed, validated tables, parents before children.

For each table, in load order: identifiers and state codes lose trailing blanks; products
whose category is unknown get a NULL category; then every row is checked against the
declared rules and either loaded or quarantined with the first rule it breaks:

1. ``not_null:<column>``
2. ``check:score`` (score outside 1..5; NULL passes)
3. ``too_long:<column>`` (text over its declared length; ids over 32, state over 2)
4. ``primary_key`` (every row of a repeated key, exact repeats included)
5. ``foreign_key:<column>`` (a non-NULL value missing from the loaded parent)

Row rules are one pass; the key rules aggregate the keys first and join only distinct
values back.  With ``on_error="fail"`` a table with any rejected row is not loaded at all,
and its children are checked against that (empty) result.

Each load attempt of a table is written to its own new folder
``<out>/<table>/attempt=<id>``, read back and verified (row count); then a marker records the
figures and the attempt.  A restart skips tables that have a marker and reads the attempt it
names; a half-written attempt of a stopped run is never read and never removed.  Rejected rows lie
in the same way under ``<out>/_quarantine/<table>`` (:func:`rejected_path`).

:func:`import_csv` does the same for tables delivered as CSV, after setting aside the records that
cannot be read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import quality
from marketlens.session import shared_dir
from marketlens.sources import fs
from marketlens.sources.csv import CORRUPT, read_csv
from marketlens.sources.tables import ID_COLUMNS, SHOP_TABLES, schema

#: Rejected values that a join may send to every task; more are joined by a shuffle.
BROADCAST_KEYS = 500_000
REPORT_SCHEMA = "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint"


def _row_rule(df: DataFrame, table: str) -> F.Column:
    rules = []
    for c in quality.NOT_NULL.get(table, ()):
        rules.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    t, c, lo, hi = quality.SCORE_CHECK
    if table == t:
        rules.append(F.when(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi)), F.lit(f"check:{c}")))
    limits = [(c, n) for t2, c, n in quality.MAX_LENGTH if t2 == table]
    limits += [(c, n) for t2, c, n in quality.FIXED_WIDTH if t2 == table]
    for c, n in limits:
        if c in df.columns:
            rules.append(F.when(F.char_length(F.col(c)) > n, F.lit(f"too_long:{c}")))
    return F.coalesce(*rules) if rules else F.lit(None).cast("string")


def _clean(df: DataFrame, table: str) -> DataFrame:
    cols = [c for c in ID_COLUMNS.get(table, ()) if c in df.columns]
    if "state" in df.columns:
        cols.append("state")
    return df.withColumns({c: F.rtrim(c) for c in cols}) if cols else df


def _few(keys: DataFrame) -> DataFrame:
    """``keys`` computed once, and broadcast if their counted number allows it.  Offending keys are
    few as a rule, so full rows need not be shuffled to find them."""
    keys = keys.checkpoint(eager=True)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _flag(df: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``_rule``, the first rule that each row breaks."""
    out = df.withColumn("_rule", _row_rule(df, table))
    key = quality.PRIMARY_KEYS.get(table)
    if key:
        dup = (
            df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
            .groupBy(*key)
            .count()
            .where(F.col("count") > 1)
            .select(*key, F.lit("primary_key").alias("_pk"))
        )
        out = out.join(_few(dup), list(key), "left").withColumn("_rule", F.coalesce("_rule", "_pk")).drop("_pk")
    for child, ccol, parent, pcol in quality.FOREIGN_KEYS:
        if child != table or parent not in loaded:
            continue
        missing = (
            df.select(ccol).where(F.col(ccol).isNotNull()).distinct()
            .join(loaded[parent].select(F.col(pcol).alias(ccol)), ccol, "left_anti")
            .withColumn("_fk", F.lit(f"foreign_key:{ccol}"))
        )
        out = out.join(_few(missing), ccol, "left").withColumn("_rule", F.coalesce("_rule", "_fk")).drop("_fk")
    return out


def _marker_dir(out: str) -> str:
    return f"{out}/_loaded"


def _done(spark: SparkSession, out: str) -> dict[str, tuple[tuple[int, int, int], str]]:
    done = {}
    for name in fs.list_names(spark, _marker_dir(out)):
        table, figures = name.split("=", 1)
        read, loaded, rejected, attempt = figures.split("-")
        done[table] = ((int(read), int(loaded), int(rejected)), attempt)
    return done


def loaded_path(spark: SparkSession, out: str, table: str) -> str:
    """Folder of the verified load of ``table`` under ``out``."""
    return f"{out}/{table}/attempt={_done(spark, out)[table][1]}"


def rejected_path(spark: SparkSession, out: str, table: str) -> str:
    """Folder of the rows that the verified load of ``table`` rejected, with their ``_rule``."""
    return f"{out}/_quarantine/{table}/attempt={_done(spark, out)[table][1]}"


def load_marketplace(
    spark: SparkSession, raw: dict[str, DataFrame], out: str, on_error: str = "quarantine"
) -> DataFrame:
    """Load ``raw`` (the nine tables, orders under ``orders``) into ``out/<table>/attempt=<id>``
    (see :func:`loaded_path`), with rejected rows and their rule beside them
    (see :func:`rejected_path`).  Returns one row per table:
    ``table_name, rows_read, rows_loaded, rows_rejected``."""
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error is 'quarantine' or 'fail'")
    shared_dir(spark)
    done = _done(spark, out)
    loaded: dict[str, DataFrame] = {}
    report = []
    for table in SHOP_TABLES:
        if table in done:
            figures, attempt = done[table]
            loaded[table] = spark.read.schema(schema(table)).parquet(f"{out}/{table}/attempt={attempt}")
            report.append((table, *figures))
            continue
        attempt = uuid.uuid4().hex[:12]
        target = f"{out}/{table}/attempt={attempt}"
        df = _clean(raw[table].select(*schema(table).fieldNames()), table)
        if table == "products" and "product_categories" in loaded:
            df = quality.null_unknown_categories(df, loaded["product_categories"])
        flagged = _flag(df, table, loaded).checkpoint(eager=True)
        counts = flagged.agg(
            F.count(F.lit(1)).alias("read"), F.count_if(F.col("_rule").isNull()).alias("ok")
        ).first()
        n_read, n_ok = counts["read"], counts["ok"]
        columns = schema(table).fieldNames()
        accepted = flagged.where(F.col("_rule").isNull()).select(*columns)
        rejected = flagged.where(F.col("_rule").isNotNull()).select(*columns, "_rule")
        if on_error == "fail" and n_ok < n_read:
            rejected = flagged.select(
                *columns, F.coalesce("_rule", F.lit("table_rejected")).alias("_rule")
            )
            accepted = accepted.limit(0)
            n_ok = 0
        accepted.write.mode("error").parquet(target)
        rejected.write.mode("error").parquet(f"{out}/_quarantine/{table}/attempt={attempt}")
        stored = spark.read.schema(schema(table)).parquet(target)
        if stored.count() != n_ok:
            raise RuntimeError(f"{table}: stored rows differ from accepted rows")
        fs.touch(spark, f"{_marker_dir(out)}/{table}={n_read}-{n_ok}-{n_read - n_ok}-{attempt}")
        loaded[table] = stored
        report.append((table, n_read, n_ok, n_read - n_ok))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def import_csv(spark: SparkSession, files: dict[str, str], out: str) -> DataFrame:
    """Load the nine tables from CSV ``files`` (table name to path) as :func:`load_marketplace` does.

    Columns map by position.  Records with too few or too many fields, or with a value that is not
    of its column's type, take no part in the rules; they are kept, raw, in ``out/_unreadable/<table>``
    folders.  Returns ``table_name, records_read, malformed, unparsable, rows_loaded, rows_rejected``,
    of which the last four add up to the second."""
    raw, counts = {}, []
    for table in SHOP_TABLES:
        run = uuid.uuid4().hex[:12]
        rows, unreadable = read_csv(spark, files[table], schema(table), f"{out}/_records/{table}-{run}")
        unreadable.write.mode("error").parquet(f"{out}/_unreadable/{table}/attempt={run}")
        found = spark.read.schema(unreadable.schema).parquet(f"{out}/_unreadable/{table}/attempt={run}").agg(
            F.count_if(F.col(CORRUPT).isNotNull()), F.count_if(F.col(CORRUPT).isNull())
        ).first()
        raw[table] = rows
        counts.append((table, *found))
    report = load_marketplace(spark, raw, out)
    unread = spark.createDataFrame(counts, "table_name string, malformed bigint, unparsable bigint")
    return report.join(unread, "table_name").select(
        "table_name", (F.col("rows_read") + F.col("malformed") + F.col("unparsable")).alias("records_read"),
        "malformed", "unparsable", "rows_loaded", "rows_rejected",
    )
