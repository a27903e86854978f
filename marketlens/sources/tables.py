"""Declared schemas of the marketplace and log tables, and readers that apply them.

Schemas are declared, never inferred.  A table is stored as ``<name>.parquet`` under a
tables folder; ``orders`` is stored as ``shop_orders``.  Readers only declare the plan: the
columns a job selects and the filters it applies reach the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column types of the nine shop tables, in file order, and of the two log tables.
SCHEMAS: dict[str, str] = {
    "product_categories": "category_name string, category_name_english string",
    "customers": (
        "customer_id string, customer_unique_id string, zip_code_prefix string, "
        "city string, state string"
    ),
    "sellers": "seller_id string, zip_code_prefix string, city string, state string",
    "products": (
        "product_id string, category_name string, name_length int, description_length int, "
        "photos_qty int, weight_g decimal(10,2), length_cm decimal(8,2), "
        "height_cm decimal(8,2), width_cm decimal(8,2)"
    ),
    "orders": (
        "order_id string, customer_id string, status string, purchase_timestamp timestamp_ntz, "
        "approved_at timestamp_ntz, delivered_carrier_date timestamp_ntz, "
        "delivered_customer_date timestamp_ntz, estimated_delivery_date timestamp_ntz"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(10,2), freight_value decimal(10,2)"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(10,2)"
    ),
    "order_reviews": (
        "review_id string, order_id string, score smallint, comment_title string, "
        "comment_message string, creation_date timestamp_ntz, answer_timestamp timestamp_ntz"
    ),
    "geolocation": (
        "zip_code_prefix string, latitude decimal(10,6), longitude decimal(10,6), "
        "city string, state string"
    ),
    "query_log": (
        "entry_id bigint, ts timestamp_ntz, server_id string, datname string, usename string, "
        "query string, relname string, exec_time_ms decimal(18,3), n_rows bigint, "
        "shared_blks_hit bigint, shared_blks_read bigint, shared_blks_dirtied bigint, "
        "temp_blks_written bigint"
    ),
    "session_log": (
        "sample_ts timestamp_ntz, server_id string, pid bigint, datname string, usename string, "
        "application_name string, state string, query_start timestamp_ntz, query string, "
        "wait_event_type string, wait_event string, blocking_pids array<bigint>, "
        "max_connections int"
    ),
}

# The nine shop tables in load order: parents before children.
SHOP_TABLES: tuple[str, ...] = (
    "product_categories",
    "customers",
    "sellers",
    "products",
    "orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "geolocation",
)

# File name of each table where it differs from the table name.
FILE_NAMES: dict[str, str] = {"orders": "shop_orders"}

# Fixed-width 32-character identifiers; trailing blanks do not count when they are compared.
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "customer_unique_id"),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "orders": ("order_id", "customer_id"),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("review_id", "order_id"),
}


def column_names(name: str) -> list[str]:
    """Declared column names of a table, in file order."""
    return [part.split()[0] for part in re.split(r",\s*(?![^()]*\))", SCHEMAS[name])]


def schema(name: str) -> StructType:
    """The declared schema of a table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table's Parquet data under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{FILE_NAMES.get(name, name)}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables; with no names, the nine shop tables."""
    return {n: read_table(spark, tables_dir, n) for n in (names or SHOP_TABLES)}
