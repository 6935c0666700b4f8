"""The report job run continuously on the order topic.

The stream's state holds one row per order id: its latest version so far.  Every micro-batch
stores the orders it touched as one numbered load (see :mod:`ordergate.sinks.loads`), and only
the last load of an order counts.  When a later message supersedes a version, that version
therefore leaves every figure, even if the order changes its province or fails validation.
Replays and the order of messages change nothing, since the latest version doesn't depend on them.

Messages without an integer order id, undecodable ones included, are kept by their payload
text, so replays of them add nothing either.

Now and then the loads are rewritten as one table with one row per order, so the report reads
about as many rows as there are orders, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordergate import schemas
from ordergate.functions.parse import normalize_status, to_amount, to_order_id, to_wall_clock
from ordergate.functions.rules import order_id_rule, rules_second_set, split_invalid, split_valid, tag_errors
from ordergate.operators import dedup, enrich, reports
from ordergate.operators.events import decode_events
from ordergate.sinks import files
from ordergate.sinks.loads import NumberedLoads
from ordergate.streaming.jobs import run, with_trigger

KEYS = ["order_id", "message"]
CURRENT = T.StructType([schemas.TYPED_ORDER["order_id"], T.StructField("message", T.StringType()), *schemas.TYPED_ORDER.fields[1:]])
TAGGED = T.StructType([*CURRENT.fields, T.StructField("updated_at_ts", T.TimestampNTZType()), T.StructField("error_reason", T.StringType())])


def order_versions(envelopes: DataFrame) -> DataFrame:
    """Every message as a version of its order; ``message`` is its text if it names no order."""
    typed = decode_events(envelopes).select(
        to_order_id("order_id").alias("order_id"),
        "raw_value",
        "customer_id",
        "province",
        to_amount("amount").alias("amount"),
        normalize_status("status").alias("status"),
        "order_date",
        "updated_at",
        to_wall_clock("updated_at").alias("updated_at_ts"),
    )
    return typed.withColumn("message", F.when(F.col("order_id").isNull(), F.col("raw_value"))).drop("raw_value")


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest version per order id, by a plain aggregation that streams can keep as state."""
    latest = versions.groupBy(*KEYS).agg(F.min(dedup.precedence()).alias("_latest"))
    return latest.select(*KEYS, *[F.col(f"_latest.{c}").alias(c) for c in dedup.TIE_BREAKERS])


def current_orders(path: str) -> NumberedLoads:
    return NumberedLoads(path, CURRENT)


def start_current_orders(envelopes: DataFrame, path: str, checkpoint: str, once: bool = True, rewrite_every: int = 100) -> StreamingQuery:
    """Keep the latest version of every order of a stream of topic records at ``path``.

    Offsets and state resume from ``checkpoint``.  A retried micro-batch replaces its own load.
    """
    orders = current_orders(path)

    def emit(batch: DataFrame, batch_id: int) -> None:
        orders.write(batch, batch_id)
        if (batch_id + 1) % rewrite_every == 0:
            orders.rewrite(orders.current(batch.sparkSession, KEYS), batch_id)

    writer = latest_versions(order_versions(envelopes)).writeStream.outputMode("update")
    return run(with_trigger(writer.option("checkpointLocation", checkpoint).foreachBatch(emit), once).start(), once)


def write_report(spark: SparkSession, path: str, customers: DataFrame, out: str) -> DataFrame:
    """Validate the current orders at ``path`` and report the valid ones by province.

    Writes ``out/quarantine`` (latest versions that fail, and messages without an order id,
    with reasons) and ``out/province_report``, each replacing the last; returns the report.
    """
    current = current_orders(path).current(spark, KEYS).withColumn("updated_at_ts", to_wall_clock("updated_at"))
    flagged = enrich.flag_known_customers(current, customers, flag="customer_found")
    tagged_path = f"{out}/tagged_orders"
    files.write_parquet(tag_errors(flagged, [order_id_rule(), *rules_second_set()]).drop("customer_found"), tagged_path)
    tagged = files.read_parquet(spark, tagged_path, TAGGED)
    files.write_parquet(split_invalid(tagged), f"{out}/quarantine")
    report = reports.province_report(enrich.enrich_orders(split_valid(tagged), customers))
    files.write_parquet(report.coalesce(1), f"{out}/province_report")
    return reports.sorted_by(files.read_parquet(spark, f"{out}/province_report", schemas.PROVINCE_REPORT), ["province"])
