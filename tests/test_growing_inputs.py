"""Work that must stay even and be done once as the topic grows; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergate import schemas
from ordergate.operators.events import decode_events, valid_events, validate_events
from ordergate.plans.event_queries import publish_missing_orders
from ordergate.sinks.compaction import _files, _merged
from ordergate.sinks.loads import NumberedLoads
from ordergate.streaming.jobs import report_state
from ordergate.streaming.landing import FILE_RECORDS, land
from ordergate.streaming.source import validated_stream

ORDER = ("1", "C1", "A", "5", "paid", "2024-01-01", "2024-01-01 10:00:00")


def messages(spark, *orders):
    at = dt.datetime(2024, 1, 1)
    texts = [json.dumps(dict(zip(schemas.ORDER_TEXT_COLUMNS, o, strict=True))).encode() for o in orders]
    return spark.createDataFrame([(b"k", text, "order_feed", 0, i, at, 0) for i, text in enumerate(texts)], schemas.ENVELOPE)


@pytest.fixture()
def planned_at_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_the_report_decodes_each_message_once(spark, scratch, planned_at_once):
    messages(spark, ORDER, ORDER).write.parquet(f"{scratch}/topic")
    report = report_state(validated_stream(spark.read.schema(schemas.ENVELOPE).parquet(f"{scratch}/topic")))
    assert "ReusedExchange" in report._jdf.queryExecution().executedPlan().toString()
    assert [(r.province, r.total_orders, r.total_customers, r.total_amount) for r in report.collect()] == [("A", 2, 1, 10.0)]


def test_filters_and_columns_share_what_was_read_from_a_message(spark, scratch):
    messages(spark, ORDER).withColumn("value", F.encode(F.lit('{"order_id": 1, "province": "A", "amount": 5.50, "order_date": "2024-01-01"}'), "utf-8")).write.parquet(f"{scratch}/topic")
    decoded = decode_events(spark.read.schema(schemas.ENVELOPE).parquet(f"{scratch}/topic"))
    valid = valid_events(validate_events(decoded)).select("order_id", "province", "amount")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(step) for step in ("from_json(ArrayType(StructType", "regexp_extract_all")] == [1, 1]
    assert [tuple(r) for r in valid.collect()] == [(1, "A", 5.5)]
    assert decoded.first()["amount"] == "5.50"


def test_a_portion_from_one_task_lands_in_several_files(spark, scratch):
    many = messages(spark, ORDER).withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(2 * FILE_RECORDS)).cast("array<long>")))
    land(many.coalesce(1), f"{scratch}/landing")
    landed = spark.read.parquet(f"{scratch}/landing").groupBy(F.input_file_name()).count()
    assert sorted(r["count"] for r in landed.collect()) == [1, FILE_RECORDS, FILE_RECORDS]


def test_each_merged_file_has_a_task_of_its_own(spark, scratch):
    dataset = NumberedLoads(f"{scratch}/data", T._parse_datatype_string("id long, province string"), ("province",))
    for load in range(2):
        dataset.write(spark.range(60).select("id", F.when(F.col("id") % 30 > 0, F.concat(F.lit("P"), F.col("id") % 30)).alias("province")), load)
    rows = dataset.stored(spark)
    dealt = _merged(rows, _files(rows, dataset, "files_before"), dataset, 1 << 27).groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
    assert [r.n for r in dealt.collect()] == [4] * 30


def test_published_orders_are_decoded_once(spark, scratch):
    new = ("2", *ORDER[1:])
    spark.createDataFrame([ORDER, new, new], schemas.ORDER_TEXT).write.parquet(f"{scratch}/order_rows.parquet")
    messages(spark, ORDER).write.parquet(f"{scratch}/order_events.parquet")
    sent = publish_missing_orders(spark, scratch)
    assert [tuple(r) for r in sent.collect()] == [new]
    assert "from_json" not in sent._jdf.queryExecution().optimizedPlan().toString()
