"""A key holding a third of the rows is split across tasks, not sent to one."""

from __future__ import annotations

import contextlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.operators.dedup import latest_orders
from ordergate.operators.enrich import enrich_orders
from ordergate.plans import customer_queries
from ordergate.sinks import files
from ordergate.sources.orders import typed_orders

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@contextlib.contextmanager
def session_conf(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed_orders(spark, n=30000):
    """Made-up orders: a third belong to one customer and one province."""
    ids = spark.range(n).repartition(8)
    hot = F.col("id") % 3 == 0
    return ids.select(
        F.col("id").cast("string").alias("order_id"),
        F.when(hot, F.lit("C000000000")).otherwise(F.format_string("C%09d", F.col("id"))).alias("customer_id"),
        F.when(hot, F.lit("Bắc Lạc")).otherwise(F.format_string("P%02d", F.col("id") % 50)).alias("province"),
        F.lit("250000").alias("amount"),
        F.lit("paid").alias("status"),
        F.lit("2024-01-05").alias("order_date"),
        F.lit("2024-01-05 10:00:00").alias("updated_at"),
    )


def test_hot_customer_join_is_split(spark):
    with session_conf(spark, SKEW_CONF):
        orders = latest_orders(typed_orders(skewed_orders(spark)))
        dim = spark.range(30000).select(
            F.format_string("C%09d", F.col("id")).alias("customer_id"),
            F.lit("Tên").alias("customer_name"),
            F.lit("Individual").alias("customer_type"),
        )
        enriched = enrich_orders(orders, dim)
        rows = enriched.collect()
        plan = enriched._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "SortMergeJoin(skew=true)" in plan
        assert len(rows) == 30000


@pytest.fixture(scope="module")
def skewed_tables(spark):
    folder = tempfile.mkdtemp(prefix="ordergate-skew-")
    skewed_orders(spark).write.parquet(f"{folder}/order_rows.parquet")
    customers = spark.range(0, 30000, 2).select(
        F.format_string("C%09d", F.col("id")).alias("customer_id"),
        F.lit("Tên").alias("customer_name"),
        F.lit("Individual").alias("customer_type"),
    )
    customers.write.parquet(f"{folder}/customer_rows.parquet")
    return folder


@pytest.mark.parametrize(
    "query,rows",
    [
        (customer_queries.tag_errors_b, 30000),
        (customer_queries.orphan_orders, 10000),
        (customer_queries.enrich_valid_orders, 20000),
    ],
)
def test_hot_customer_is_split_in_whole_queries(spark, skewed_tables, query, rows):
    with session_conf(spark, SKEW_CONF):
        result = query(spark, skewed_tables)
        assert len(result.collect()) == rows
        assert "SortMergeJoin(skew=true)" in result._jdf.queryExecution().executedPlan().toString()


def test_hot_province_is_written_by_several_tasks(spark, scratch):
    conf = dict(SKEW_CONF, **{"spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true"})
    with session_conf(spark, conf):
        target = os.path.join(scratch, "by_province")
        rows = typed_orders(skewed_orders(spark)).select(*schemas.ORDER_COLUMNS)
        files.write_partitioned(rows, target, ["province"])
        hot_dir = os.path.join(target, "province=Bắc Lạc")
        data_files = [f for f in os.listdir(hot_dir) if f.endswith(".parquet")]
        assert len(data_files) > 1
        back = files.read_partitioned(spark, target, schemas.ORDER, ["province"])
        assert back.filter(F.col("province") == "Bắc Lạc").count() == 10000
