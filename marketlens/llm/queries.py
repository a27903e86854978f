"""The operators applied to a folder of tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    decontamination,
    inner_product_search,
    licenses,
    mixing,
    personal_data,
    repeats,
    simhash,
    token_alignment,
    toxicity,
    url_templates,
    vectors,
)

#: Sources take these weights in turn.
SOURCE_WEIGHTS = [5, 2, 1]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with cosine 0.98 or more."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"), min_cosine=0.98)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits or fewer."""
    return simhash.near_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 150 % of all words takes from each document."""
    return mixing.mix(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, share=1.5, most_repeats=2.0)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    return personal_data.personal_data(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    return toxicity.score_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), threshold=0.3
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.find_leaks(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents"))


#: Rules by host and the start of the path; the longest that fits decides.
URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
    ("allow", "com/fr/"), ("block", "com/de/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_templates.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.token_links(_table(spark, tables_dir, "documents"))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others with the largest inner products."""
    vectors = _table(spark, tables_dir, "embeddings")
    return inner_product_search.top_products(vectors, F.col("vec_id") % 20 == 0, k=20)
