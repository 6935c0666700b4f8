"""Latest-version deduplication, duplicate detection and the customer checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.operators.dedup import duplicate_rows_per_key, latest_orders, superseded_versions
from ordergate.operators.enrich import customer_exists, enrich_orders, orphan_orders
from ordergate.operators.validation import tag_second_set
from ordergate.functions.rules import split_valid
from ordergate.sources.orders import typed_orders


def orders(spark, rows):
    return typed_orders(spark.createDataFrame(rows, schemas.ORDER_TEXT))


VERSIONS = [
    # order 1: the newest version wins even though it comes first in the file
    ("1", "C1", "P", "100", "paid", "2024-01-01", "2024-01-03 00:00:00"),
    ("1", "C1", "P", "100", "pending", "2024-01-01", "2024-01-01 00:00:00"),
    # order 2: equal times tie-break on the other columns, smallest first
    ("2", "C2", "P", "100", "PAID", "2024-01-01", "2024-01-02 00:00:00"),
    ("2", "C2", "P", "100", "CANCELLED", "2024-01-01", "2024-01-02 00:00:00"),
    # order 3: an unparseable time loses to any real time
    ("3", "C3", "P", "100", "paid", "2024-01-01", "2024-01-02T00:00:00"),
    ("3", "C3", "P", "50", "paid", "2024-01-01", "2023-01-01 00:00:00"),
    # order 4: exact repeats collapse to one row
    ("4", "C4", "P", "100", "paid", "2024-01-01", "2024-01-02 00:00:00"),
    ("4", "C4", "P", "100", "paid", "2024-01-01", "2024-01-02 00:00:00"),
    ("4", "C4", "P", "100", "paid", "2024-01-01", "2024-01-02 00:00:00"),
    # NULL ids form one group
    (None, "C5", "P", "1", "paid", "2024-01-01", "2024-01-02 00:00:00"),
    ("x9", "C6", "P", "2", "paid", "2024-01-01", "2024-01-05 00:00:00"),
]


def test_latest_version_rules(spark):
    latest = {r.order_id: r for r in latest_orders(orders(spark, VERSIONS)).collect()}
    assert latest[1].status == "PAID"
    assert latest[2].status == "CANCELLED"
    assert latest[3].amount == 50.0
    assert len(latest) == 5
    assert latest[None].customer_id == "C6"


def test_dedup_is_idempotent_and_partitioning_independent(spark):
    typed = orders(spark, VERSIONS)
    once = latest_orders(typed)
    reshuffled = latest_orders(typed.repartition(7, F.rand(3)))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, reshuffled.collect()), key=str)
    again = latest_orders(once.drop("updated_at_ts"))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_superseded_versions_complement_latest(spark):
    typed = orders(spark, VERSIONS)
    dropped = superseded_versions(typed).collect()
    assert len(dropped) == len(VERSIONS) - latest_orders(typed).count()
    assert sum(1 for r in dropped if r.order_id == 4) == 2


def test_dedup_plan_limits_before_shuffle(spark):
    plan = latest_orders(orders(spark, VERSIONS))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


CUSTOMERS = [("C1", "An", "Individual"), ("C2", "Bình", "Business"), ("C2", "Bình", "Business"),
             ("C3", "Cường", None), ("C3", "Khác", "business"), (None, "Ghost", "Individual")]


def test_customer_checks_treat_null_keys_as_unknown(spark):
    typed = orders(spark, [
        ("1", "C1", "P", "100", "paid", "2024-01-01", "2024-01-02 00:00:00"),
        ("2", None, "P", "100", "paid", "2024-01-01", "2024-01-02 00:00:00"),
        ("3", "c1", "P", "100", "paid", "2024-01-01", "2024-01-02 00:00:00"),
        ("4", " C1", "P", "100", "paid", "2024-01-01", "2024-01-02 00:00:00"),
    ])
    dim = spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER)
    found = dict(customer_exists(typed, dim).collect())
    assert found == {"C1": True, None: False, "c1": False, " C1": False}
    tagged = {r.order_id: r.error_reason for r in tag_second_set(latest_orders(typed), dim).collect()}
    assert tagged == {1: "", 2: "CUSTOMER_NOT_FOUND", 3: "CUSTOMER_NOT_FOUND", 4: "CUSTOMER_NOT_FOUND"}
    orphans = {r.order_id for r in orphan_orders(latest_orders(typed), dim).collect()}
    assert orphans == {2, 3, 4}


def test_newest_invalid_version_quarantines_the_order(spark):
    typed = orders(spark, [
        ("1", "C1", "P", "100", "paid", "2024-01-01", "2024-01-01 00:00:00"),
        ("1", "C1", "P", "abc", "paid", "2024-01-01", "2024-01-05 00:00:00"),
    ])
    dim = spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER)
    tagged = tag_second_set(latest_orders(typed), dim).collect()
    assert [(r.order_id, r.error_reason) for r in tagged] == [(1, "INVALID_AMOUNT")]


def test_enrichment_repeats_orders_for_repeated_dimension_rows(spark):
    typed = orders(spark, [
        ("1", "C2", "P", "600000", "paid", "2024-01-01", "2024-01-02 00:00:00"),
        ("2", "C3", "P", "250000", "paid", "2024-01-01", "2024-01-02 00:00:00"),
    ])
    dim = spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER)
    valid = split_valid(tag_second_set(latest_orders(typed), dim))
    enriched = enrich_orders(valid, dim)
    assert enriched.columns[0] == "customer_id"
    rows = enriched.collect()
    assert sorted((r.order_id, r.customer_name, r.order_level) for r in rows) == [
        (1, "Bình", "HIGH"), (1, "Bình", "HIGH"), (2, "Cường", "MEDIUM"), (2, "Khác", "MEDIUM")]


def test_duplicate_dimension_keys(spark):
    dim = spark.createDataFrame(CUSTOMERS + [(None, "Ghost", "Individual")], schemas.CUSTOMER)
    got = {r.customer_id: (r.rows, r.distinct_rows) for r in duplicate_rows_per_key(dim, "customer_id").collect()}
    assert got == {"C2": (2, 1), "C3": (2, 2), None: (2, 1)}


def test_null_ids_can_pass_through_deduplication(spark):
    typed = orders(spark, VERSIONS)
    kept = latest_orders(typed, keep_null_keys=True).collect()
    assert sum(1 for r in kept if r.order_id is None) == 2
    assert len(kept) == 6
