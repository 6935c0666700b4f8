"""Merging the small files that frequent loads leave into few large ones."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.operators.reconcile import checksum
from ordergate.operators.setops import symmetric_difference
from ordergate.sinks.loads import LOAD, NumberedLoads

FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """The merged files don't hold the same rows as the files that they were to replace."""


def _contents(rows: DataFrame, dataset: NumberedLoads) -> DataFrame:
    """Row count and checksum per directory, whatever the order and files of the rows."""
    return rows.groupBy(*dataset.by).agg(F.count(F.lit(1)).alias("rows"), checksum(dataset.schema.fieldNames()))


def _files(rows: DataFrame, dataset: NumberedLoads, name: str) -> DataFrame:
    """Rows, files and bytes per directory."""
    per_file = rows.groupBy(*dataset.by, "file").agg(F.count(F.lit(1)).alias("_rows"), F.max("file_size").alias("_size"))
    return per_file.groupBy(*dataset.by).agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias(name), F.sum("_size").alias("_bytes"))


def _beside(rows: DataFrame, figures: DataFrame, dataset: NumberedLoads) -> DataFrame:
    """The rows with their directory's figures; a NULL directory is one like any other."""
    renamed = figures.withColumnsRenamed({c: f"_{c}" for c in dataset.by})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in dataset.by], F.lit(True))
    return rows.join(renamed, same).drop(*[f"_{c}" for c in dataset.by])


def _merged(rows: DataFrame, before: DataFrame, dataset: NumberedLoads, file_bytes: int) -> DataFrame:
    """The rows, each directory's dealt over as many tasks as it needs files.

    Every file has a task of its own: dealt by hash, some tasks would get the rows of several.
    """
    needed = F.least(F.col("files_before"), F.ceil(F.col("_bytes") / file_bytes)).cast("long").alias("_needed")
    first, plan = 0, []
    for figures in before.select(*dataset.by, needed).collect():
        plan.append((*figures, first))
        first += figures["_needed"]
    schema = before.select(*dataset.by, needed, F.lit(0).cast("long").alias("_first")).schema
    dealt = _beside(rows, rows.sparkSession.createDataFrame(plan, schema), dataset)
    part = F.pmod(F.xxhash64(*dataset.schema.fieldNames()), F.col("_needed"))
    return dealt.repartitionById(max(first, 1), (F.col("_first") + part).cast("int"))


def compact(spark: SparkSession, dataset: NumberedLoads, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge a dataset's files to about ``file_bytes`` each; return rows and files per directory.

    A directory that fits into one file gets one.  The merged files are compared with the old
    ones by row count and checksum before readers turn to them.  The job that adds loads may go
    on meanwhile: loads that arrive later stay beside the merged files until the next time.
    Only figures per directory reach the driver.
    """
    rows = dataset.stored(spark)
    figures = _files(rows, dataset, "files_before")
    before = spark.createDataFrame(figures.collect(), figures.schema)
    last = rows.agg(F.max(LOAD)).first()[0]
    if last is not None and last > dataset.last_whole(spark):
        dataset.write_whole(_merged(rows, before, dataset, file_bytes), last)
        if not symmetric_difference(_contents(rows, dataset), _contents(dataset.whole(spark, last), dataset)).isEmpty():
            raise CompactionError(f"load {last} of {dataset.path} was merged with other contents")
        dataset.publish(spark, last)
    after = _files(dataset.stored(spark).where(F.col(LOAD) <= last), dataset, "files_after").drop("_bytes")
    return _beside(after, before.select(*dataset.by, "files_before"), dataset).select(*dataset.by, "rows", "files_before", "files_after")
