"""Typed and text scans of an order export.

The export may arrive as a Parquet table of text cells or as headed CSV files;
both are read as text under a declared schema and typed with the strict
parsers of :mod:`ordergate.functions.parse`.  A cell that fails to type becomes
NULL and its row is kept, so profiling and validation can see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.functions.parse import to_amount, to_order_id


class EmptyInputError(ValueError):
    """Raised when a job that must publish something is given no rows."""


def typed_orders(text: DataFrame) -> DataFrame:
    """Type the seven text columns: 64-bit order id, double amount, the rest kept as text."""
    return text.select(
        to_order_id("order_id").alias("order_id"),
        F.col("customer_id"),
        F.col("province"),
        to_amount("amount").alias("amount"),
        F.col("status"),
        F.col("order_date"),
        F.col("updated_at"),
    )


def text_orders(text: DataFrame, require_rows: bool = True) -> DataFrame:
    """Every column as text with NULL cells turned into ''; refuses an empty input.

    The emptiness check reads at most one row.
    """
    if require_rows and text.isEmpty():
        raise EmptyInputError("the order export has no rows")
    return text.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.ORDER_TEXT_COLUMNS])


def read_export_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, strict_header: bool = False
) -> DataFrame:
    """Read a headed order CSV by position as text, keeping every row.

    Cells are taken exactly as written: no inference pass, no whitespace
    trimming; an empty unquoted cell reads as NULL.  Columns beyond the
    declared ones are ignored; with ``strict_header`` every file's header must
    name exactly the declared columns, in order, or the read fails.
    """
    cols = columns or schemas.ORDER_TEXT_COLUMNS
    schema = schemas.T.StructType([schemas.T.StructField(c, schemas.S, True) for c in cols])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not strict_header)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_typed_export_csv(spark: SparkSession, path: str, strict_header: bool = False) -> DataFrame:
    """Typed scan of a headed order CSV (see :func:`typed_orders`)."""
    return typed_orders(read_export_csv(spark, path, strict_header=strict_header))
