"""Streaming jobs over validated order events.

* inspect: every event, valid or not, with its reason and position (append).
* valid append: valid events into a province-partitioned Parquet dataset.
* province report, update or complete output, with exact distinct customers.
* province report with a bounded-size customer sketch.

Each job has its own checkpoint and is restartable: offsets, state and sink
commits are kept there, so a restart neither skips nor repeats input, and a
restart with no new input emits nothing.

The exact report counts a customer when the stream first shows it in a
province.  Streaming deduplication remembers each (province, customer) pair
under a key of its own, so no state value grows with the number of customers;
the report itself is one small state row per province.  All state is in the
checkpoint: a restart may write to another folder and still reports right
totals.  Reports are written under the batch id, so a retried batch overwrites
its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordergate import schemas
from ordergate.operators import reports
from ordergate.operators.events import valid_events
from ordergate.sinks.loads import NumberedLoads
from ordergate.streaming.source import validated_stream

INSPECT_COLUMNS = [
    "order_id",
    "customer_id",
    "province",
    "amount",
    "status",
    "order_date",
    "error_reason",
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
]

PROCESSING_INTERVAL = "5 seconds"

REPORT_WITH_BATCH = T.StructType(schemas.PROVINCE_REPORT.fields + [T.StructField("batch_id", T.LongType(), True)])

APPROX_REPORT = T.StructType(
    [
        T.StructField("province", T.StringType(), True),
        T.StructField("total_orders", T.LongType(), True),
        T.StructField("approx_customers", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("avg_amount", T.DoubleType(), True),
        T.StructField("success_orders", T.LongType(), True),
        T.StructField("failed_orders", T.LongType(), True),
    ]
)

APPROX_WITH_BATCH = T.StructType(APPROX_REPORT.fields + [T.StructField("batch_id", T.LongType(), True)])


def with_trigger(writer: DataStreamWriter, once: bool, interval: str = PROCESSING_INTERVAL) -> DataStreamWriter:
    """Drain what is available and stop, or run a micro-batch every ``interval``."""
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def run(query: StreamingQuery, once: bool) -> StreamingQuery:
    """Wait for a draining query to finish (and surface its error); leave a continuous one running."""
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# --- stateless jobs --------------------------------------------------------------------------


def start_inspect(
    validated: DataFrame, path: str, checkpoint: str, once: bool = True, console: bool = False
) -> StreamingQuery:
    """Every event with its reason and envelope position; append-only Parquet, or console (30 rows)."""
    writer = validated.select(*INSPECT_COLUMNS).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if console:
        writer = writer.format("console").option("truncate", False).option("numRows", 30)
    else:
        writer = writer.format("parquet").option("path", path)
    return run(with_trigger(writer, once).start(), once)


def appended_events(path: str) -> NumberedLoads:
    """The dataset of :func:`start_valid_append`, in one directory per province."""
    return NumberedLoads(path, schemas.VALIDATED_EVENT, ("province",))


def start_valid_append(validated: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Valid events appended by province.

    Each micro-batch is one load of the dataset, so a retried one replaces its own files, and the
    dataset can be compacted while the stream goes on.
    """
    dataset = appended_events(path)
    writer = valid_events(validated).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return run(with_trigger(writer.foreachBatch(dataset.write), once).start(), once)


# --- exact province report ---------------------------------------------------------------------


def distinct_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop repeated rows within each Arrow batch."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def first_sightings(valid: DataFrame) -> DataFrame:
    """Each (province, customer) pair of a stream once, when it first appears.

    Repeats are dropped within each Arrow batch before the shuffle, so a customer
    with a large share of the events doesn't send them all to one task.
    """
    pairs = valid.filter(F.col("customer_id").isNotNull()).select("province", "customer_id")
    return pairs.mapInArrow(distinct_in_batches, pairs.schema).dropDuplicates(["province", "customer_id"])


def report_state(validated: DataFrame) -> DataFrame:
    """The province report over valid events as one streaming aggregation.

    Orders and customers are two branches of one stream.  Both read the same shuffle, so each
    message is decoded and validated once, not once per branch.  The columns cross it as one value:
    left apart, each branch would drop those it doesn't need and get a shuffle of its own.
    """
    event = F.array(F.struct("province", "customer_id", "amount", "status")).alias("_event")
    tasks = 3 * validated.sparkSession.sparkContext.defaultParallelism
    valid = valid_events(validated).select(event).repartition(tasks).select(F.inline("_event"))
    orders = valid.select("province", "amount", "status", F.lit(1).alias("_order"), F.lit(0).alias("_customer"))
    customers = first_sightings(valid).select("province", F.lit(0).alias("_order"), F.lit(1).alias("_customer"))
    return (
        orders.unionByName(customers, allowMissingColumns=True)
        .groupBy("province")
        .agg(
            F.sum("_order").alias("total_orders"),
            F.sum("_customer").alias("total_customers"),
            reports.total_amount(),
            reports.avg_amount(),
            reports.success_orders(),
            reports.failed_orders(),
        )
    )


def _start_report(report: DataFrame, mode: str, out: str, checkpoint: str, once: bool) -> StreamingQuery:
    """Write what the report emits for each micro-batch, at most a row per province, under its batch id."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        # Not coalesce(1), which would run the stateful stage in a single task.
        batch.repartition(1).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = report.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(emit)
    return run(with_trigger(writer, once).start(), once)


def start_report_complete(validated: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """After every micro-batch, write the whole province report."""
    return _start_report(report_state(validated), "complete", out, checkpoint, once)


def start_report_update(validated: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """After every micro-batch, write the current report rows of the provinces it changed."""
    return _start_report(report_state(validated), "update", out, checkpoint, once)


# --- approximate province report ---------------------------------------------------------------


def start_report_approx(
    validated: DataFrame, out: str, checkpoint: str, once: bool = True, lg_k: int = reports.SKETCH_LG_K
) -> StreamingQuery:
    """Province report whose customer figure is a fixed-size sketch per province (complete output)."""
    state = reports.approx_group_report(valid_events(validated), ["province"], lg_k)
    return _start_report(state, "complete", out, checkpoint, once)


# --- one entry point per output mode ----------------------------------------------------------

MODES = ("inspect", "append", "update", "complete", "approx")


def checkpoint_for(checkpoint_root: str, mode: str) -> str:
    """Each output mode keeps its own checkpoint: offsets, state and commits never mix."""
    return f"{checkpoint_root.rstrip('/')}/{mode}"


def start_event_stream(
    envelopes: DataFrame, mode: str, output_root: str, checkpoint_root: str, once: bool = True
) -> StreamingQuery:
    """Decode and validate a stream of topic records and start the job for ``mode``.

    inspect: every event with its reason; append: valid events by province;
    update / complete: the exact province report; approx: the report with a
    customer sketch.  ``once`` drains what is available and stops; otherwise
    a micro-batch runs every 5 seconds.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    validated = validated_stream(envelopes)
    out = f"{output_root.rstrip('/')}/{mode}"
    checkpoint = checkpoint_for(checkpoint_root, mode)
    starters = {
        "inspect": start_inspect,
        "append": start_valid_append,
        "update": start_report_update,
        "complete": start_report_complete,
        "approx": start_report_approx,
    }
    return starters[mode](validated, out, checkpoint, once)


# --- final results ---------------------------------------------------------------------------


def last_complete_table(spark: SparkSession, out: str, schema: T.StructType = REPORT_WITH_BATCH) -> DataFrame:
    """The table emitted by the last micro-batch of a complete-output report."""
    emitted = spark.read.schema(schema).parquet(out)
    last = emitted.agg(F.max("batch_id").alias("_last"))
    return emitted.join(last, emitted["batch_id"] == last["_last"], "left_semi").drop("batch_id")


def last_update_rows(spark: SparkSession, out: str) -> DataFrame:
    """The last emitted row of every province of an update-output report.

    An aggregation picks the row of the greatest batch id per province, so the
    emitted rows of one province are combined on the map side, not gathered.
    """
    emitted = spark.read.schema(REPORT_WITH_BATCH).parquet(out)
    metrics = schemas.REPORT_METRICS
    last = emitted.groupBy("province").agg(F.max_by(F.struct(*metrics), "batch_id").alias("_last"))
    return last.select("province", *[F.col(f"_last.{m}").alias(m) for m in metrics])