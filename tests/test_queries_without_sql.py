"""Registered queries whose result SQL cannot state, checked by round trips and laws on the odd tables."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.plans import customer_queries, event_queries, order_queries, output_queries
from ordergate.sources import tables


def text_rows(spark, tables_dir):
    return Counter(tuple(r) for r in order_queries.text_order_scan(spark, tables_dir).collect())


def decoded_cells(value: bytes) -> tuple:
    payload = json.loads(bytes(value).decode("utf-8"))
    return tuple(payload[c] for c in schemas.ORDER_TEXT_COLUMNS)


def test_encoded_messages_decode_back_to_the_export(spark, odd_tables):
    rows = event_queries.encode_order_events(spark, odd_tables).collect()
    assert Counter(decoded_cells(r.value) for r in rows) == text_rows(spark, odd_tables)
    assert all(bytes(r.key).decode("utf-8") == json.loads(bytes(r.value))["order_id"] for r in rows)


def test_published_messages_repeat_the_export(spark, odd_tables):
    rows = event_queries.publish_order_events(spark, odd_tables, repeat=2).collect()
    expected = Counter({k: 2 * n for k, n in text_rows(spark, odd_tables).items()})
    assert Counter(decoded_cells(r.value) for r in rows) == expected
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    partitions = {}
    for r in rows:
        partitions.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in partitions.values())


def test_layout_audit_accounts_for_every_enriched_row(spark, odd_tables):
    audit = output_queries.layout_audit(spark, odd_tables).collect()
    enriched = customer_queries.enrich_valid_orders(spark, odd_tables)
    assert sum(r.rows for r in audit) == enriched.count()
    assert all(r.files >= 1 for r in audit)
    expected_dirs = enriched.select(F.when(F.col("province") == "", None).otherwise(F.col("province"))).distinct().count()
    assert len(audit) == expected_dirs


def test_synthetic_orders_match_the_export_size_and_pass_validation(spark, odd_tables):
    synthetic = order_queries.synthesize_orders(spark, odd_tables)
    assert synthetic.count() == tables.order_rows(spark, odd_tables).count()
    assert synthetic.select("order_id").distinct().count() == synthetic.count()
    amounts = synthetic.select(F.col("amount").cast("double").alias("a"))
    assert amounts.filter((F.col("a") < 50000) | (F.col("a") > 800000) | (F.col("a") % 1000 != 0)).count() == 0


def test_injected_faults_are_caught(spark, odd_tables):
    from ordergate.functions.parse import to_amount
    from ordergate.functions.rules import error_reason, rules_first_set

    faulty = order_queries.inject_faults(spark, odd_tables)
    assert faulty.columns == schemas.ORDER_TEXT_COLUMNS + ["planted_fault"]
    checked = faulty.withColumn("amount", to_amount("amount")).withColumn("error_reason", error_reason(rules_first_set()))
    planted = checked.filter(F.col("planted_fault").isNotNull())
    assert planted.count() > 0
    assert planted.filter(F.col("error_reason") == "").count() == 0


def test_stage_counts_obey_their_laws(spark, odd_tables):
    rows = {r.stage: r.rows for r in customer_queries.stage_counts(spark, odd_tables).collect()}
    assert rows["valid_a"] + rows["invalid_a"] == rows["raw"] == tables.order_rows(spark, odd_tables).count()
    assert rows["valid_b"] + rows["invalid_b"] == rows["deduplicated"]
    assert rows["deduplicated"] == order_queries.dedup_latest_orders(spark, odd_tables).count()
