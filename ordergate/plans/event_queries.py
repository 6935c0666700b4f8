"""Queries over the order topic read as a batch, plus encoding and publishing of order messages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.operators import events, reports
from ordergate.operators.reconcile import key_coverage
from ordergate.plans.sql_common import DECODED, EVENT_FIELDS, REPORT_METRICS, TYPED_ORDERS, VALIDATED
from ordergate.session import dataset_tag, job_dir
from ordergate.sinks import files, topic
from ordergate.sources import tables
from ordergate.sources.orders import text_orders, typed_orders

# Every order field as text, '' where it is missing.
TEXT_FIELDS = ", ".join(f"coalesce({c}, '') AS {c}" for c in schemas.ORDER_TEXT.fieldNames())


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope position, payload text and the eight payload fields of every message."""
    return events.decode_events(tables.order_events(spark, tables_dir))


DECODE_EVENTS_SQL = DECODED


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages typed, normalised and tagged with the event rule set."""
    return events.validate_events(events.decode_events(tables.order_events(spark, tables_dir)))


VALIDATE_EVENTS_SQL = VALIDATED


def undecodable_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload is missing or not one JSON object."""
    return events.undecodable_events(tables.order_events(spark, tables_dir))


UNDECODABLE_EVENTS_SQL = """
SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, decode(value) AS raw_value
FROM order_events
WHERE NOT CASE WHEN coalesce(json_valid(decode(value)), false) THEN json_type(decode(value)) = 'OBJECT' ELSE false END
"""


def event_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members that messages carry by name and JSON type: new, missing and retyped fields show up here."""
    return events.event_schema_drift(tables.order_events(spark, tables_dir))


EVENT_SCHEMA_DRIFT_SQL = f"""
WITH messages AS (
  SELECT decode(value) AS raw, "timestamp" AS seen FROM order_events
  WHERE CASE WHEN coalesce(json_valid(decode(value)), false) THEN json_type(decode(value)) = 'OBJECT' ELSE false END
), carried AS (
  SELECT DISTINCT rowid, name AS field, seen,
         CASE json_type(raw, '$."' || name || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM (SELECT row_number() OVER () AS rowid, raw, seen, unnest(json_keys(raw)) AS name FROM messages) k
), missing AS (
  SELECT name AS field, seen, 'missing' AS json_type FROM messages, (SELECT unnest({EVENT_FIELDS}) AS name) d
  WHERE NOT list_contains(json_keys(raw), name)
)
SELECT field, json_type, list_contains({EVENT_FIELDS}, field) AS declared, count(*) AS messages, min(seen) AS first_seen, max(seen) AS last_seen
FROM (SELECT field, seen, json_type FROM carried UNION ALL SELECT field, seen, json_type FROM missing) m GROUP BY field, json_type
"""


def event_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province report over valid events, computed as one batch: what every streaming report must reach."""
    valid = events.valid_events(validate_events(spark, tables_dir))
    return reports.group_report(valid, ["province"])


EVENT_REPORT_BATCH_SQL = f"""
SELECT province, {REPORT_METRICS} FROM ({VALIDATED}) v WHERE error_reason = '' GROUP BY province
"""


def replayed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stored more than once in a partition, with copies and offset range."""
    return events.replayed_messages(tables.order_events(spark, tables_dir))


REPLAYED_EVENTS_SQL = """
SELECT "partition" AS kafka_partition, key, value, count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM order_events GROUP BY "partition", key, value HAVING count(*) > 1
"""


def encode_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row as a keyed UTF-8 JSON message stamped with its sending time."""
    return events.encode_events(text_orders(tables.order_rows(spark, tables_dir)))


def publish_order_events(spark: SparkSession, tables_dir: str, repeat: int = 1) -> DataFrame:
    """Publish the encoded messages ``repeat`` times to envelope files and read them back."""
    messages = events.encode_events(text_orders(tables.order_rows(spark, tables_dir)))
    target = job_dir(spark, dataset_tag(tables_dir), "published_order_feed")
    topic.publish_envelopes(messages, target, repeat=repeat)
    return files.read_parquet(spark, target).select("key", "value", "partition", "offset")


def publish_missing(orders: DataFrame, carried: DataFrame, path: str) -> None:
    """Add messages for the orders that the topic doesn't carry yet to the envelope files at ``path``.

    ``carried`` are all messages of the topic, those at ``path`` included.  A stopped run stores
    nothing and can be repeated; after a finished one there is nothing left to send.
    """
    last = carried.agg(F.max("offset")).first()[0]
    messages = events.encode_events(events.unpublished_orders(orders, carried))
    topic.append_envelopes(topic.as_envelopes(messages, "order_feed", partitions=3, offset_base=0 if last is None else last + 1), path)


def publish_missing_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the exported orders that the topic lacks; returns them as read back from it."""
    orders, carried = text_orders(tables.order_rows(spark, tables_dir)), tables.order_events(spark, tables_dir)
    target = job_dir(spark, dataset_tag(tables_dir), "missing_orders", uuid.uuid4().hex)
    publish_missing(orders, carried, target)
    # Most messages may be new: they are decoded once, for the check and for the result.
    files.write_parquet(events.carried_orders(files.read_parquet(spark, target)), f"{target}-decoded")
    sent = files.read_parquet(spark, f"{target}-decoded", schemas.ORDER_TEXT)
    if not events.missing_orders(orders, events.carried_orders(carried).unionByName(sent)).isEmpty():
        raise RuntimeError(f"the topic still lacks exported orders after publishing to {target}")
    return sent


PUBLISH_MISSING_ORDERS_SQL = f"""
SELECT {TEXT_FIELDS} FROM order_rows
EXCEPT
SELECT {TEXT_FIELDS} FROM ({DECODED}) d
WHERE CASE WHEN coalesce(json_valid(raw_value), false) THEN json_type(raw_value) = 'OBJECT' ELSE false END
"""


def late_events(spark: SparkSession, tables_dir: str, max_delay_hours: float = 24.0) -> DataFrame:
    """Valid messages arriving more than ``max_delay_hours`` after their version time,
    per province and arrival day: how much of the stream comes late, and how late."""
    return events.late_events(validate_events(spark, tables_dir), max_delay_hours)


LATE_EVENTS_SQL = f"""
SELECT province, arrival_date, count(*) AS late_messages, max(delay_hours) AS max_delay_hours FROM (
  SELECT province, CAST(timezone('UTC', kafka_timestamp) AS DATE) AS arrival_date,
         date_diff('microsecond', updated_at_ts, timezone('UTC', kafka_timestamp)) / 1e6 / 3600.0 AS delay_hours
  FROM ({VALIDATED}) v WHERE error_reason = '' AND updated_at_ts IS NOT NULL
) d WHERE delay_hours > 24.0 GROUP BY province, arrival_date
"""


def order_event_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids of the export that never reached the topic, and ids on the topic that the
    export lacks: the publisher reconciled with its source."""
    exported = typed_orders(tables.order_rows(spark, tables_dir))
    published = validate_events(spark, tables_dir)
    return key_coverage(exported, published, "order_id", "in_export", "on_topic")


ORDER_EVENT_COVERAGE_SQL = f"""
WITH e AS (SELECT DISTINCT order_id FROM ({TYPED_ORDERS}) t WHERE order_id IS NOT NULL),
     p AS (SELECT DISTINCT order_id FROM ({VALIDATED}) v WHERE order_id IS NOT NULL)
SELECT coalesce(e.order_id, p.order_id) AS order_id, e.order_id IS NOT NULL AS in_export,
       p.order_id IS NOT NULL AS on_topic
FROM e FULL OUTER JOIN p ON e.order_id = p.order_id
WHERE e.order_id IS NULL OR p.order_id IS NULL
"""
