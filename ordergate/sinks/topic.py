"""Publishing encoded order messages to the order topic.

With a broker, :func:`publish_to_kafka` writes through Spark's Kafka sink with
``acks=all``.  Without one, :func:`publish_envelopes` lands the same messages
as Parquet files in the topic's envelope layout, which the streaming jobs read
as their source.  The publish is a distributed write: repeated copies come
from ``explode`` (no cross join), a message's partition is a hash of its key
(equal keys share a partition), and offsets are unique, increasing ids per
write (gaps are allowed, as in a compacted topic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENVELOPE_ORDER = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def with_copies(df: DataFrame, repeat: int) -> DataFrame:
    """Each row ``repeat`` times."""
    if repeat < 1:
        raise ValueError("repeat must be at least 1")
    if repeat == 1:
        return df
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(repeat)))).drop("_copy")


def key_partition(key_col: str, partitions: int):
    """Topic partition of a message: a hash of its key bytes, so equal keys share a partition."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions)).cast("int")


def as_envelopes(messages: DataFrame, topic: str, partitions: int, repeat: int = 1, offset_base: int = 0) -> DataFrame:
    """(key, value) messages laid out as topic records with partition, offset and arrival time."""
    copies = with_copies(messages.select("key", "value"), repeat)
    return copies.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        key_partition("key", partitions).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(offset_base)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_envelopes(messages: DataFrame, path: str, topic: str = "order_feed", partitions: int = 3, repeat: int = 1) -> None:
    """Replace the envelope files at ``path`` with the published messages.

    The write commits as one job: either every message is stored or none.
    """
    as_envelopes(messages, topic, partitions, repeat).write.mode("overwrite").parquet(path)


def append_envelopes(envelopes: DataFrame, path: str, file_records: int = 0) -> None:
    """Land more records (already in envelope layout) in an envelope folder a stream reads.

    Files hold at most ``file_records`` records each; 0 sets no bound.
    """
    envelopes.select(*ENVELOPE_ORDER).write.mode("append").option("maxRecordsPerFile", file_records).parquet(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, repeat: int = 1) -> None:
    """Write messages through Spark's Kafka sink, each acknowledged by all in-sync replicas.

    Needs the spark-sql-kafka connector on the classpath.
    """
    (
        with_copies(messages.select("key", "value"), repeat)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )
