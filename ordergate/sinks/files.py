"""Dataset writers and their read-back readers.

* Parquet in replace mode, plain or one directory per partition value.
* Append with a schema check that refuses a mismatch before anything is written.
* A single headed CSV file for small reports people open by hand.

Partitioned writes use the ``rebalance`` hint on the partition columns: with
adaptive execution Spark groups rows by partition value (few files per
directory) but splits a hot value across several tasks instead of sending a
province that holds a fifth of the rows to one writer.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergate.schemas import partitioned_layout

# Marker for NULL when reading a CSV report back; no real cell holds it, so an
# unquoted empty cell reads as NULL while a quoted "" stays an empty string.
CSV_NULL_MARKER = "\u0000"


class SchemaMismatchError(ValueError):
    """Raised when an append would change the column names or types of a dataset."""


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace ``path`` with one directory per value of ``by``, whatever the session's overwrite mode."""
    writer = df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*by).parquet(path)


def write_routed(df: DataFrame, path: str, by: str) -> None:
    """Replace ``path`` with one directory per value of ``by``, which has only a few values.

    Every task writes its own rows to each directory, so the frame isn't shuffled.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(by).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, by: list[str]) -> DataFrame:
    """Read a partitioned dataset; partition columns come back last, as text.

    Both NULL and '' partition values come back as NULL.
    """
    return spark.read.schema(partitioned_layout(schema, by)).option("basePath", path).parquet(path)


def existing_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema stored in a dataset's footers, or None when nothing is there yet."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_append_schema(df: DataFrame, target_schema: T.StructType | None) -> None:
    """Refuse an append whose column names, order or types differ from the target."""
    if target_schema is None:
        return
    if _shape(df.schema) != _shape(target_schema):
        raise SchemaMismatchError(
            f"append refused: incoming {_shape(df.schema)} differs from target {_shape(target_schema)}"
        )


def append_parquet(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Add ``df`` to ``path`` after checking it matches the stored schema; never deduplicates."""
    check_append_schema(df, existing_schema(spark, path))
    df.write.mode("append").parquet(path)


def data_schema(schema: T.StructType, exclude: list[str]) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in exclude])


def write_load(spark: SparkSession, df: DataFrame, path: str, load_col: str, load_id: str, replace_all: bool = False) -> None:
    """Write ``df`` as one load of a dataset partitioned by ``load_col``.

    A load replaces only its own partition directory (dynamic partition
    overwrite), so writing the same load again, after a restart or a retry,
    leaves one copy instead of two.  ``replace_all`` starts the dataset afresh.
    The incoming columns must match the data columns already stored.
    """
    if not replace_all:
        stored = existing_schema(spark, path)
        if stored is not None:
            check_append_schema(df, data_schema(stored, [load_col]))
    writer = df.withColumn(load_col, F.lit(load_id)).write.partitionBy(load_col).mode("overwrite")
    writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic").parquet(path)


def read_loads(spark: SparkSession, path: str, schema: T.StructType, load_col: str) -> DataFrame:
    """All loads of a dataset written by :func:`write_load`, without the load column."""
    layout = T.StructType(schema.fields + [T.StructField(load_col, T.StringType(), True)])
    return spark.read.schema(layout).parquet(path).select(*schema.fieldNames())


def write_csv_report(df: DataFrame, path: str) -> None:
    """Replace ``path`` with exactly one headed CSV data file; cell text is written untrimmed.

    Only for small results (a report with one row per group): all rows go to
    one writer task.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report back under its schema, keeping NULL and '' apart."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("nullValue", CSV_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
