"""Declared schemas for every input and output.

Schemas are always declared, never inferred: inference costs an extra pass over
the data and silently changes types when a file happens to hold odd values.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()

ORDER_TEXT_COLUMNS = ["order_id", "customer_id", "province", "amount", "status", "order_date", "updated_at"]

# Raw order export: every cell is text.
ORDER_TEXT = T.StructType([T.StructField(c, S, True) for c in ORDER_TEXT_COLUMNS])

# Order export after typing: 64-bit id, double amount, the rest as text.
TYPED_ORDER = T.StructType(
    [
        T.StructField("order_id", L, True),
        T.StructField("customer_id", S, True),
        T.StructField("province", S, True),
        T.StructField("amount", D, True),
        T.StructField("status", S, True),
        T.StructField("order_date", S, True),
        T.StructField("updated_at", S, True),
    ]
)

# The six columns of an order without version time.
ORDER_COLUMNS = ["order_id", "customer_id", "province", "amount", "status", "order_date"]
ORDER = T.StructType([f for f in TYPED_ORDER.fields if f.name in ORDER_COLUMNS])

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "customer_type"]
CUSTOMER = T.StructType([T.StructField(c, S, True) for c in CUSTOMER_COLUMNS])

# Typed batches of new orders to append.
ORDER_APPEND = T.StructType(ORDER.fields + [T.StructField("batch_no", T.IntegerType(), True)])

# Message envelope of the order topic (the Kafka record layout).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", S, True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", L, True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

EVENT_FIELDS = ORDER_TEXT_COLUMNS + ["event_sent_at"]

# JSON payload of an order event: eight string members.
EVENT_PAYLOAD = T.StructType([T.StructField(c, S, True) for c in EVENT_FIELDS])

# Decoded and validated order events.
VALIDATED_EVENT = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", L, True),
        T.StructField("kafka_timestamp", T.TimestampType(), True),
        T.StructField("raw_value", S, True),
        T.StructField("order_id", L, True),
        T.StructField("customer_id", S, True),
        T.StructField("province", S, True),
        T.StructField("amount", D, True),
        T.StructField("status", S, True),
        T.StructField("order_date", S, True),
        T.StructField("updated_at", S, True),
        T.StructField("event_sent_at", S, True),
        T.StructField("order_date_ts", T.DateType(), True),
        T.StructField("updated_at_ts", T.TimestampNTZType(), True),
        T.StructField("error_reason", S, True),
    ]
)

# Enriched valid orders.
ENRICHED_ORDER = T.StructType(
    [
        T.StructField("customer_id", S, True),
        T.StructField("order_id", L, True),
        T.StructField("province", S, True),
        T.StructField("amount", D, True),
        T.StructField("status", S, True),
        T.StructField("order_date", S, True),
        T.StructField("updated_at", S, True),
        T.StructField("updated_at_ts", T.TimestampNTZType(), True),
        T.StructField("customer_name", S, True),
        T.StructField("customer_type", S, True),
        T.StructField("order_level", S, True),
    ]
)

REPORT_METRICS = ["total_orders", "total_customers", "total_amount", "avg_amount", "success_orders", "failed_orders"]

PROVINCE_REPORT = T.StructType(
    [
        T.StructField("province", S, True),
        T.StructField("total_orders", L, True),
        T.StructField("total_customers", L, True),
        T.StructField("total_amount", D, True),
        T.StructField("avg_amount", D, True),
        T.StructField("success_orders", L, True),
        T.StructField("failed_orders", L, True),
    ]
)


def partitioned_layout(schema: T.StructType, by: list[str]) -> T.StructType:
    """Schema of a dataset written with partitionBy(*by): partition columns move last as text."""
    rest = [f for f in schema.fields if f.name not in by]
    parts = [T.StructField(name, S, True) for name in by]
    return T.StructType(rest + parts)
