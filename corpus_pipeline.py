"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps; what it returns
is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, mixing, personal_data, simhash, toxicity
from marketlens.llm.common import stored
from marketlens.llm.queries import SOURCE_WEIGHTS


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents whose toxicity score reaches 0.3."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.without_toxic(docs, labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in three bits or fewer."""
    return simhash.without_near_copies(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data and credentials replaced by their kind; n_chars follows the new text."""
    weights = personal_data.train(docs)
    text = personal_data.masked(F.col("text"), weights)
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out until the sources have their target shares of words."""
    return mixing.mixed(docs, SOURCE_WEIGHTS, share=1.5, most_repeats=2.0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
