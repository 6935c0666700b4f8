"""Shared building blocks of the batch jobs, from a tables folder to typed, tagged and enriched frames.

Each function returns a lazy DataFrame; queries compose them and Catalyst
plans the whole chain at once, pruning columns back into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordergate.functions.rules import amount_ok, date_ok, split_invalid, split_valid
from ordergate.operators.dedup import latest_orders
from ordergate.operators.enrich import enrich_orders
from ordergate.operators.validation import tag_first_set, tag_second_set
from ordergate.sources import tables
from ordergate.sources.orders import typed_orders


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_orders(tables.order_rows(spark, tables_dir))


def tagged_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_first_set(typed(spark, tables_dir))


def valid_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_valid(tagged_first(spark, tables_dir))


def invalid_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_invalid(tagged_first(spark, tables_dir))


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_orders(typed(spark, tables_dir))


def tagged_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_second_set(latest(spark, tables_dir), tables.customer_rows(spark, tables_dir))


def invalid_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_invalid(tagged_second(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid latest orders with their customer; the inner join also checks that the customer exists."""
    sound = latest(spark, tables_dir).filter(amount_ok("amount") & date_ok("order_date"))
    return enrich_orders(sound, tables.customer_rows(spark, tables_dir), how="inner")
