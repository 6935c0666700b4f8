"""Datasets that grow by loads: the report on current orders, merged batches, compaction."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.operators import events
from ordergate.plans import flows, merge_queries
from ordergate.sinks.compaction import CompactionError, compact
from ordergate.sinks.loads import NumberedLoads
from ordergate.sources import tables
from ordergate.streaming import jobs
from ordergate.streaming.current_orders import start_current_orders, write_report
from ordergate.streaming.landing import land
from ordergate.streaming.source import read_envelope_stream, validated_stream
from tests.compare import compare_query, duck
from tests.test_events_and_streams import envelope_frame, rows_of

CUSTOMERS = [("C1", "An", "Individual"), ("C2", "Bình", "Business"), ("C2", "Bình", "Business"), (None, "x", "y")]


def message(order_id, customer_id="C1", province="P", amount="10", status="paid", date="2024-01-05", updated="2024-01-05 10:00:00"):
    """A made-up order message."""
    cells = [order_id, customer_id, province, amount, status, date, updated, "now"]
    return json.dumps(dict(zip(schemas.EVENT_FIELDS, cells, strict=True))).encode()


MESSAGES = [
    message("1"),
    message("1", province="Q", updated="2024-01-06 10:00:00"),  # moves to another province
    message("2"),
    message("2", amount="-5", updated="2024-01-07 10:00:00"),  # the newest version is faulty
    message("3", amount="NaN"),
    message("3", amount="7", updated="2024-01-08 10:00:00"),
    message("4", customer_id="C2", status="cancelled"),  # its customer has two rows
    message("5", customer_id="nobody"),
    message("6", updated="never"),
    message("6", province="R", updated=None),
    message("x7"),
    b'{"order_id": "8", "cust',
    None,
]


def reported(spark, folder, messages, portions, rewrite_every):
    """Report and quarantine after streaming the messages in portions, restarted before each."""
    customers = spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER)
    for i in range(portions):
        land(envelope_frame(spark, messages[i::portions]), f"{folder}/landing")
        start_current_orders(read_envelope_stream(spark, f"{folder}/landing"), f"{folder}/orders", f"{folder}/checkpoint", rewrite_every=rewrite_every)
    report = write_report(spark, f"{folder}/orders", customers, f"{folder}/out")
    return rows_of(report), rows_of(spark.read.parquet(f"{folder}/out/quarantine").select("order_id", "message", "error_reason"))


def test_only_latest_versions_are_reported_however_messages_arrive(spark, scratch):
    report, quarantine = reported(spark, f"{scratch}/whole", MESSAGES, 1, 100)
    # Order 4 counts twice, as its customer has two rows.
    assert report == [("P", 4, 2, 37.0, 9.25, 2, 2), ("Q", 1, 1, 10.0, 10.0, 1, 0)]
    reasons = {(order_id, message): reason for order_id, message, reason in quarantine}
    assert reasons[2, None] == "INVALID_AMOUNT" and reasons[5, None] == "CUSTOMER_NOT_FOUND"
    assert reasons[None, MESSAGES[10].decode()] == "INVALID_ORDER_ID" and reasons[None, None].startswith("INVALID_ORDER_ID,")
    assert len(quarantine) == 5
    shuffled = MESSAGES * 2
    random.Random(1).shuffle(shuffled)
    assert reported(spark, f"{scratch}/parts", shuffled, 3, 2) == (report, quarantine)


def test_merged_batches_match_when_stopped_and_repeated(spark, small_tables, scratch):
    customers, batches = tables.customer_rows(spark, small_tables), tables.order_appends(spark, small_tables)
    target = merge_queries.merged_orders(f"{scratch}/orders")
    merge_queries.start_merging(flows.latest(spark, small_tables), customers, target)
    started = rows_of(target.read(spark))
    # A run that stopped within the second batch leaves readers with the earlier state.
    merge_queries.load_batch(batches.where("batch_no = 1"), 1, customers, target)
    merge_queries.load_batch(batches.where("batch_no = 2").limit(3), 2, customers, target)
    assert target.last_whole(spark) == 0
    for _ in range(2):
        merged = merge_queries.load_batches(spark, batches, customers, target)
        assert compare_query(merged, duck(small_tables), merge_queries.MERGE_ORDER_BATCHES_SQL) is None
    assert merged.count() == merged.select("order_id").distinct().count() > len(started)
    assert sorted(os.listdir(f"{scratch}/orders/whole/load=3"))[-2:] == ["state=quarantined", "state=valid"]
    with pytest.raises(ValueError):
        merge_queries.load_batch(batches, 0, customers, target)


def test_corrections_move_orders_between_valid_and_quarantined(spark, scratch):
    customers = spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER)
    latest = spark.createDataFrame(
        [(1, "C1", "P", -1.0, "PAID", "2024-01-01", "", None), (2, "C1", "P", 1.0, "PAID", "2024-01-01", "", None), (None, "C1", "P", 1.0, "PAID", "2024-01-01", "", None)],
        schemas.T.StructType([*schemas.TYPED_ORDER.fields, schemas.T.StructField("updated_at_ts", schemas.T.TimestampNTZType())]),
    )
    rows = [(1, "C1", "P", 5.0, " paid ", "2024-01-01", 1), (2, None, None, None, None, None, 2), (3, "C2", "P", 5.0, "PAID", "2024-01-01", 2)]
    target = merge_queries.merged_orders(f"{scratch}/orders")
    merge_queries.start_merging(latest, customers, target)
    found = merge_queries.load_batches(spark, spark.createDataFrame(rows, schemas.ORDER_APPEND), customers, target)
    assert {tuple(r) for r in found.collect()} == {
        (1, "C1", "P", 5.0, "PAID", "2024-01-01", ""),
        (2, None, None, None, None, None, "INVALID_AMOUNT,INVALID_DATE,CUSTOMER_NOT_FOUND"),
        (3, "C2", "P", 5.0, "PAID", "2024-01-01", ""),
        (None, "C1", "P", 1.0, "PAID", "2024-01-01", ""),
    }


def test_streams_go_on_appending_to_a_compacted_dataset(spark, small_tables, scratch):
    messages = tables.order_events(spark, small_tables)
    dataset = jobs.appended_events(f"{scratch}/out")

    def add(portion):
        land(messages.where(F.col("offset") % 4 == portion), f"{scratch}/landing")
        jobs.start_valid_append(validated_stream(read_envelope_stream(spark, f"{scratch}/landing")), f"{scratch}/out", f"{scratch}/checkpoint")

    for portion in (0, 1, 2):
        add(portion)
    before = rows_of(dataset.read(spark))
    audit = compact(spark, dataset).collect()
    assert rows_of(dataset.read(spark)) == before and sum(r.rows for r in audit) == len(before)
    assert all(r.files_after == 1 <= r.files_before for r in audit) and any(r.files_before > 1 for r in audit)
    assert all(r.files_after == r.files_before for r in compact(spark, dataset).collect())
    add(3)
    valid = events.valid_events(events.validate_events(events.decode_events(messages))).select(dataset.read(spark).columns)
    assert rows_of(dataset.read(spark)) == rows_of(valid)
    assert {r.province: r.rows for r in compact(spark, dataset).collect()} == {r.province: r["count"] for r in valid.groupBy("province").count().collect()}


def test_large_directories_keep_several_files(spark, scratch):
    dataset = NumberedLoads(f"{scratch}/d", schemas.ORDER, ("province",))
    rows = spark.range(4000).select(
        F.col("id").alias("order_id"), F.sha2(F.col("id").cast("string"), 256).alias("customer_id"), F.when(F.col("id") > 9, "P").alias("province"),
        F.col("id").cast("double").alias("amount"), F.lit("PAID").alias("status"), F.lit("").alias("order_date"),
    )
    for number in range(3):
        dataset.write(rows.where(F.col("order_id") % 3 == number).repartition(4), number)
    audit = {r.province: r for r in compact(spark, dataset, file_bytes=100_000).collect()}
    assert 1 < audit["P"].files_after < audit["P"].files_before == 12 and audit[None].files_after == 1
    assert rows_of(dataset.read(spark)) == rows_of(rows.select(dataset.read(spark).columns))


def test_merged_files_with_other_rows_are_not_published(spark, scratch, monkeypatch):
    dataset = NumberedLoads(f"{scratch}/d", schemas.CUSTOMER, ("customer_type",))
    dataset.write(spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER), 0)
    write = NumberedLoads.write_whole
    monkeypatch.setattr(NumberedLoads, "write_whole", lambda self, rows, number: write(self, rows.limit(2), number))
    with pytest.raises(CompactionError):
        compact(spark, dataset)
    assert dataset.last_whole(spark) == -1 and dataset.read(spark).count() == len(CUSTOMERS)
