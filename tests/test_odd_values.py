"""Values that are rare in exports but must not be lost, altered or accepted."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordergate.operators.events import decode_events, utc_iso
from ordergate.sinks.files import read_csv_report, write_csv_report, write_partitioned


# Made-up payloads, each broken in its own way.
@pytest.mark.parametrize("tail", ["] any junk }", "]}", ', "amount": NaN}', ", 'province': 'x'}"])
def test_malformed_payloads_do_not_decode(spark, tail):
    text = '{"order_id": "1"' + (tail if tail[0] == "," else "}" + tail)
    row = spark.range(1).select(
        F.lit(0).alias("partition"), F.lit(0).alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(text).cast("binary").alias("value")
    )
    assert decode_events(row).first()["order_id"] is None


def test_utc_time_is_right_at_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for when in (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 6, 30)):
            micros = int(when.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
            text = spark.range(1).select(utc_iso(F.timestamp_micros(F.lit(micros)))).first()[0]
            assert text == when.strftime("%Y-%m-%dT%H:%M:%S.000000+00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_partitioned_write_replaces_old_partitions_in_dynamic_sessions(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "province string, n int")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned(rows, f"{scratch}/x", ["province"])
        write_partitioned(rows.where("n = 2"), f"{scratch}/x", ["province"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(f"{scratch}/x").count() == 1


def test_line_breaks_survive_a_csv_report(spark, scratch):
    rows = spark.createDataFrame([("a\nb", 1), ("c\rd", 2), ("e\r\nf", 3)], "province string, n int")
    write_csv_report(rows, f"{scratch}/report")
    assert sorted(read_csv_report(spark, f"{scratch}/report", rows.schema).collect()) == sorted(rows.collect())
