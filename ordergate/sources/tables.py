"""Readers for the raw tables of the order domain, under declared schemas.

A tables folder holds one Parquet dataset per table (``<name>.parquet``).
Passing the declared schema skips footer-based schema merging and pins the
types the rest of the library relies on; Catalyst still prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordergate import schemas

ORDER_ROWS = "order_rows"
CUSTOMER_ROWS = "customer_rows"
ORDER_EVENTS = "order_events"
ORDER_APPENDS = "order_appends"

DECLARED = {
    ORDER_ROWS: schemas.ORDER_TEXT,
    CUSTOMER_ROWS: schemas.CUSTOMER,
    ORDER_EVENTS: schemas.ENVELOPE,
    ORDER_APPENDS: schemas.ORDER_APPEND,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema (if it has one)."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order export, one row per exported line, every cell as text."""
    return read_table(spark, tables_dir, ORDER_ROWS)


def customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension export, all text."""
    return read_table(spark, tables_dir, CUSTOMER_ROWS)


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the order topic in their envelope layout."""
    return read_table(spark, tables_dir, ORDER_EVENTS)


def order_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed batches of new orders to append."""
    return read_table(spark, tables_dir, ORDER_APPENDS)
