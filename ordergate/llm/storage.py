"""Intermediate tables that several jobs of one operator read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordergate.session import job_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_path(spark: SparkSession, label: str) -> str:
    """A path for a new table in the folder that the cluster shares."""
    return job_dir(spark, "llm", f"{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
