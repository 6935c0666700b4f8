"""Streaming sources of the order topic.

With a broker, :func:`read_kafka_stream` subscribes through Spark's Kafka
source.  Offline, :func:`read_envelope_stream` reads envelope files (the same
record layout) landed in a folder; the file source keeps the files it has
processed in its checkpoint, so a restarted query picks up only new files.
Both start from the earliest available data and tolerate missing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordergate import schemas
from ordergate.operators.events import decode_events, validate_events


def read_envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the envelope files of ``path`` under the declared envelope schema."""
    reader = spark.readStream.schema(schemas.ENVELOPE).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topic``; needs the spark-sql-kafka connector on the classpath."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .load()
    )


def validated_stream(envelopes: DataFrame) -> DataFrame:
    """Decode and validate a stream of envelopes with the event rule set."""
    return validate_events(decode_events(envelopes))
