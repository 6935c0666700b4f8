"""Audit of a written dataset's physical layout, computed by Spark from file metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def layout_audit(dataset: DataFrame, by: list[str]) -> DataFrame:
    """Per partition directory: how many data files it holds and how many rows.

    ``dataset`` is a partitioned read; the file of each row comes from the
    hidden ``_metadata`` column, so no driver-side directory listing is needed.
    """
    return dataset.groupBy(*by).agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )
