"""Sinks, read-back layouts and reconciliation checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.operators.layout import layout_audit
from ordergate.plans import output_queries
from ordergate.sinks import files

ORDERS = [
    (1, "C1", "Bắc Lạc", 100.0, "PAID", "2024-01-01"),
    (2, "C1", "Bắc Lạc ", 250000.5, "PAID", "2024-01-01"),
    (3, "C2", "", 7.0, "CANCELLED", "2024-01-01"),
    (4, "C3", None, 9.0, "PENDING", "2024-01-01"),
    (5, "C3", "HLX", 1.0, "PAID", "2024-01-01"),
    (6, "C3", "Hlx", 1.0, "PAID", "2024-01-01"),
]


def order_frame(spark, rows=ORDERS):
    return spark.createDataFrame(rows, schemas.ORDER)


def test_append_refuses_schema_mismatch_before_writing(spark, scratch):
    target = os.path.join(scratch, "t")
    files.write_parquet(order_frame(spark), target)
    wrong = order_frame(spark).withColumn("order_id", F.col("order_id").cast("int"))
    with pytest.raises(files.SchemaMismatchError):
        files.append_parquet(spark, wrong, target)
    renamed = order_frame(spark).withColumnRenamed("status", "state")
    with pytest.raises(files.SchemaMismatchError):
        files.append_parquet(spark, renamed, target)
    assert spark.read.parquet(target).count() == len(ORDERS)
    files.append_parquet(spark, order_frame(spark), target)
    assert spark.read.parquet(target).count() == 2 * len(ORDERS)


def test_partitioned_round_trip_keeps_texts_and_folds_empty_into_null(spark, scratch):
    target = os.path.join(scratch, "p")
    files.write_partitioned(order_frame(spark), target, ["province"])
    back = files.read_partitioned(spark, target, schemas.ORDER, ["province"])
    assert back.columns[-1] == "province"
    provinces = sorted((r.province is None, r.province or "") for r in back.collect())
    assert provinces == sorted([(False, "Bắc Lạc"), (False, "Bắc Lạc "), (True, ""), (True, ""),
                                (False, "HLX"), (False, "Hlx")])
    audit = {r.province: (r.files, r.rows) for r in layout_audit(back, ["province"]).collect()}
    assert audit[None][1] == 2 and audit["Bắc Lạc"][1] == 1 and all(f >= 1 for f, _ in audit.values())


def test_partition_filter_reaches_the_scan(spark, scratch):
    target = os.path.join(scratch, "p")
    files.write_partitioned(order_frame(spark), target, ["province"])
    back = files.read_partitioned(spark, target, schemas.ORDER, ["province"])
    one = back.filter(F.col("province") == "Bắc Lạc")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(province" in plan
    assert [r.order_id for r in one.collect()] == [1]


def test_csv_report_keeps_null_and_empty_apart(spark, scratch):
    target = os.path.join(scratch, "csv")
    report = spark.createDataFrame(
        [(None, 1, 1, 2.5, 2.5, 1, 0), ("", 2, 1, 3.0, 1.5, 0, 0), (" Nam Vân ", 1, 1, 0.1, 0.1, 0, 1),
         ('a "quoted", text', 1, 1, 1e20, 1e20, 0, 0)],
        schemas.PROVINCE_REPORT)
    files.write_csv_report(report, target)
    data_files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(data_files) == 1
    with open(os.path.join(target, data_files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(schemas.PROVINCE_REPORT.fieldNames())
    back = files.read_csv_report(spark, target, schemas.PROVINCE_REPORT)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_append_batches_are_not_repeated_after_restart(spark, scratch):
    target = output_queries.AppendTarget(os.path.join(scratch, "orders"))
    output_queries.reset_append_target(spark, order_frame(spark), target)
    batches = spark.createDataFrame(
        [(10, "C1", "P", 1.0, "PAID", "2024-01-01", 1), (1, "C1", "P", 1.0, "PAID", "2024-01-01", 2)],
        schemas.ORDER_APPEND)
    first = output_queries.append_batches(spark, batches, target)
    assert first.columns == schemas.ORDER.fieldNames()
    first_count = first.count()
    again = output_queries.append_batches(spark, batches, target)
    assert first_count == again.count() == len(ORDERS) + 2
    assert sorted(r.order_id for r in again.collect()) == sorted([1, 1, 2, 3, 4, 5, 6, 10])


def test_batch_append_refuses_schema_mismatch(spark, scratch):
    target = output_queries.AppendTarget(os.path.join(scratch, "orders"))
    output_queries.reset_append_target(spark, order_frame(spark), target)
    wrong = spark.createDataFrame([(10, "C1", "P", 1, "PAID", "2024-01-01", 1)],
                                  "order_id long, customer_id string, province string, amount long, status string, "
                                  "order_date string, batch_no int")
    with pytest.raises(files.SchemaMismatchError):
        output_queries.append_batches(spark, wrong, target)
    assert output_queries.append_batches(spark, wrong.limit(0), target).count() == len(ORDERS)


def test_save_mode_cycle_counts(spark, scratch):
    extra = order_frame(spark, ORDERS[:2])
    out = output_queries.save_mode_cycle_job(spark, order_frame(spark), extra, os.path.join(scratch, "s"))
    assert [tuple(r) for r in out.collect()] == [("overwrite_1", 6), ("append", 8), ("overwrite_2", 6)]
