"""Datasets that grow by numbered loads and can be rewritten while they grow.

A dataset's folder holds three tables:

* ``loads/load=N``: the rows that load N brought.  Writing a load again replaces it, so a
  stopped or finished load can be repeated.
* ``whole/load=N``: everything up to load N, rewritten together.
* ``ready/load=N``: one row, written once ``whole/load=N`` is complete and checked.

Readers take the last whole table that is ready and the loads after it.  Rewriting therefore
never changes what they see before it is done, and needs no pause of the job that adds loads.
Files that a rewrite has replaced are no longer read; the folder's owner may expire them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergate.schemas import partitioned_layout

LOAD = "load"


@dataclass(frozen=True)
class NumberedLoads:
    """A dataset at ``path`` with the columns of ``schema``, in one directory per value of ``by``."""

    path: str
    schema: T.StructType
    by: tuple[str, ...] = ()

    def write(self, rows: DataFrame, number: int) -> None:
        """Add ``rows`` as load ``number``, or put them in its place."""
        self._write(rows, f"loads/{LOAD}={number}")

    def rewrite(self, rows: DataFrame, number: int) -> None:
        """Let ``rows`` stand for everything up to load ``number``; nothing if that is done already."""
        if number > self.last_whole(rows.sparkSession):
            self.write_whole(rows, number)
            self.publish(rows.sparkSession, number)

    def write_whole(self, rows: DataFrame, number: int) -> None:
        """Store what :meth:`publish` will let stand for everything up to load ``number``."""
        self._write(rows, f"whole/{LOAD}={number}")

    def _write(self, rows: DataFrame, folder: str) -> None:
        writer = rows.select(*self.schema.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*self.by).parquet(f"{self.path}/{folder}")

    def publish(self, spark: SparkSession, number: int) -> None:
        spark.range(1).write.mode("overwrite").parquet(f"{self.path}/ready/{LOAD}={number}")

    def last_whole(self, spark: SparkSession) -> int:
        """The number of the last whole table that is ready, or -1."""
        try:
            ready = spark.read.schema(f"id long, {LOAD} long").parquet(f"{self.path}/ready")
        except AnalysisException:
            return -1
        last = ready.agg(F.max(LOAD)).first()[0]
        return -1 if last is None else last

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        layout = partitioned_layout(self.schema, list(self.by)).add(LOAD, T.LongType())
        try:
            rows = spark.read.schema(layout).parquet(f"{self.path}/{table}")
        except AnalysisException:
            return spark.createDataFrame([], layout.add("file", T.StringType()).add("file_size", T.LongType()))
        return rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size"))

    def whole(self, spark: SparkSession, number: int) -> DataFrame:
        return self._read(spark, "whole").where(F.col(LOAD) == number)

    def stored(self, spark: SparkSession) -> DataFrame:
        """All rows, with their load's number and the path and size of the file that holds them."""
        last = self.last_whole(spark)
        later = self._read(spark, "loads").where(F.col(LOAD) > last)
        return later if last < 0 else self.whole(spark, last).unionByName(later)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows.  Columns in ``by`` come last, as text."""
        return self.stored(spark).select(*partitioned_layout(self.schema, list(self.by)).fieldNames())

    def current(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """For every value of ``keys`` the row that the latest load brought (one, if it brought several)."""
        rest = [c for c in self.schema.fieldNames() if c not in keys]
        latest = self.stored(spark).groupBy(*keys).agg(F.max_by(F.struct(*rest), LOAD).alias("_latest"))
        return latest.select(*keys, "_latest.*").select(*self.schema.fieldNames())
