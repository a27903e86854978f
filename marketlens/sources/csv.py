"""Header-first UTF-8 CSV, read by column position into a declared schema.

* The header line is skipped; its names are ignored, columns map by position.
* Fields may be quoted with doubled quotes and hold newlines (LF or CRLF), quotes, trailing
  backslashes, blanks and any Unicode text; they come back byte for byte.
* An unquoted empty field is NULL; a quoted empty field ``""`` is the empty string.  (The
  reader's NULL marker is set to a character that never occurs, so only truly empty fields
  become NULL.)
* Records with too few or too many fields, or with a value that does not fit its column's type,
  are set aside, not returned.

Files with multi-line records cannot be split, so each is read by one task.  Whether a table has any
is found by one look at its lines: a field that goes on in the next line leaves a quote unclosed.
Files of other tables are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import run_dir

CORRUPT = "_corrupt_record"
_NEVER = "\u0000"


def write_csv(df: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Write ``df`` as header-first CSV that :func:`read_csv` reads back exactly."""
    out = df.toDF(*header) if header else df
    (
        out.write.mode("error")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def has_multi_line_records(spark: SparkSession, path: str) -> bool:
    """Whether some line of the files at ``path`` ends inside a quoted field."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType, parsed: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read CSV at ``path`` into ``schema`` by position.  Returns ``(rows, rejected)``: typed rows,
    and the raw fields of the other records with the whole record (if its fields are too few or
    too many) and ``unparsed``, the columns whose value does not fit.

    The files are parsed once, into Parquet at ``parsed`` (a new folder if not given)."""
    names = [f.name for f in schema.fields]
    raw_schema = ", ".join(f"`{n}` string" for n in names) + f", {CORRUPT} string"
    raw = (
        spark.read.schema(raw_schema)
        .option("header", True)
        .option("multiLine", has_multi_line_records(spark, path))
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NEVER)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
    )
    typed = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in schema.fields}
    misfits = [F.when(F.col(f"`{n}`").isNotNull() & c.isNull(), F.lit(n)) for n, c in typed.items()]
    parsed = parsed or f"{run_dir(spark, 'csv')}/parsed"
    raw.select(
        F.struct(*(c.alias(n) for n, c in typed.items())).alias("typed"),
        F.struct(*(f"`{n}`" for n in names)).alias("raw"),
        CORRUPT,
        F.array_compact(F.array(*misfits)).alias("unparsed"),
    ).write.mode("error").parquet(parsed)
    records = spark.read.parquet(parsed)
    good = F.col(CORRUPT).isNull() & (F.size("unparsed") == 0)
    return records.where(good).select("typed.*"), records.where(~good).select("raw.*", CORRUPT, "unparsed")
