"""Landing topic records as envelope files for the file-based stream source.

Records are split by offset within each topic partition, so earlier messages
land before later ones, as they would arrive from the broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.sinks.topic import append_envelopes

BOUNDS = "partition int, _lo long, _hi long"

# A file is read by one task, so a portion that few tasks wrote still has to be many files.
FILE_RECORDS = 50_000


def offset_portions(envelopes: DataFrame, portions: int) -> list[DataFrame]:
    """Split records into ``portions`` consecutive offset ranges per topic partition.

    The offset bounds are computed once and held as a small table with one row
    per topic partition, a size fixed by the topic's configuration, so every
    portion joins them by broadcast instead of aggregating the records again.
    """
    spark = envelopes.sparkSession
    bounds_rows = envelopes.groupBy("partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi")).collect()
    bounds = spark.createDataFrame(bounds_rows, BOUNDS)
    ranked = envelopes.join(F.broadcast(bounds), "partition").withColumn(
        "_portion",
        F.floor((F.col("offset") - F.col("_lo")) * F.lit(portions) / (F.col("_hi") - F.col("_lo") + F.lit(1))),
    )
    cols = envelopes.columns
    return [ranked.filter(F.col("_portion") == i).select(*cols) for i in range(portions)]


def land(envelopes: DataFrame, landing_dir: str) -> None:
    """Append records to the landing folder a stream reads from."""
    append_envelopes(envelopes, landing_dir, FILE_RECORDS)
