"""Seeded stand-in orders and planted faults."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordergate.operators.synth import BREAKS, inject_faults, synthesize_orders
from ordergate.operators.validation import tag_first_set
from ordergate.sources import tables
from ordergate.sources.orders import typed_orders


@pytest.fixture(scope="module")
def export(spark):
    return tables.order_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_synthetic_orders_are_clean_seeded_and_like_the_export(spark, export):
    a = synthesize_orders(export, 2000, seed=7)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, synthesize_orders(export.repartition(5), 2000, seed=7).collect()))
    assert a.columns == export.columns
    assert tag_first_set(typed_orders(a)).filter(F.col("error_reason") != "").count() == 0
    known = export.select("province", "status").collect()
    assert {r.province for r in rows} <= {r.province for r in known}
    assert {r.status for r in rows} <= {r.status for r in known}
    assert all(int(r.amount) % 1000 == 0 and r.order_date <= r.updated_at[:10] for r in rows)


def test_customers_grow_with_orders(spark, export):
    few, many = (synthesize_orders(export, n).select("customer_id").distinct().count() for n in (1000, 10_000))
    assert many > 5 * few


def test_every_planted_fault_is_caught(spark, export):
    faulty = inject_faults(synthesize_orders(export, 2000), share=0.3, seed=11)
    tagged = tag_first_set(typed_orders(faulty.drop("planted_fault"))).collect()
    planted = {int(r.order_id): r.planted_fault for r in faulty.collect()}
    assert set(planted.values()) == {None, *BREAKS}
    assert all(r.error_reason == (planted[r.order_id] or "") for r in tagged)
