"""Orders as of a past time, customers without a sure row, and publishing what the topic lacks; all rows are made up."""

from __future__ import annotations

import datetime as dt

from ordergate import schemas
from ordergate.operators import customers, events, history, outliers
from ordergate.plans.event_queries import publish_missing
from ordergate.sources.orders import typed_orders


def orders(spark, *rows):
    return spark.createDataFrame(rows, schemas.ORDER_TEXT)


def test_orders_as_of_a_time_and_repeated_versions(spark):
    rows = [
        ("1", "C1", "A", "5", "pending", "2024-01-01", "2024-01-01 10:00:00"),
        ("1", "C1", "A", "5.0", " PENDING", "2024-01-01", "2024-01-02 10:00:00"),
        ("1", "C1", "", "5", "paid", "2024-01-01", "2024-01-03 10:00:00"),
        ("1", "C1", None, "5", "paid", "2024-01-01", "2024-01-04 10:00:00"),
        ("2", "C1", "A", "x", "paid", "2024-01-01", "2024-01-03 00:00:00"),
        ("3", "C1", "A", "5", "paid", "2024-01-01", "yesterday"),
    ]
    found = history.order_history(typed_orders(orders(spark, *rows, *rows)))
    assert [(r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.where("order_id = 1").orderBy("valid_from").collect()] == [
        ("PENDING", 1, 3), ("PAID", 3, None),
    ]
    as_of = lambda *time: {r.order_id: r.status for r in history.orders_as_of(found, dt.datetime(2024, 1, *time)).collect()}
    assert as_of(1, 9) == {} and as_of(3, 9) == {1: "PENDING", 2: "PAID"} and as_of(3, 10) == {1: "PAID", 2: "PAID"}


def test_backlog_has_days_on_which_the_state_stays(spark):
    rows = [("1", "C1", "A", "5", "pending", "2024-01-01", "2024-01-01 10:00:00"), ("2", "C1", "B", "5", "paid", "2024-01-01", "2024-01-05 10:00:00"),
            ("1", "C1", "A", "5", "paid", "2024-01-01", "2024-01-09 10:00:00")]
    found = {(r.day.day, r.province, r.status): r.orders for r in history.daily_backlog(typed_orders(orders(spark, *rows))).collect()}
    assert found == {(1, "A", "PENDING"): 1, (5, "A", "PENDING"): 1, (5, "B", "PAID"): 1, (9, "A", "PAID"): 1, (9, "B", "PAID"): 1}


def test_customers_conflict_only_under_an_id(spark):
    rows = [("C1", "An ", "business"), ("C1", "An", "Business"), ("C2", "Bo", "Individual"), ("C2", "Bo", None), (None, "Cy", "Business"), (None, "Di", "Business")]
    found = {(r.customer_id, r.customer_name, r.customer_type): (r.copies, r.error_reason) for r in customers.tag_customers(spark.createDataFrame(rows, schemas.CUSTOMER)).collect()}
    assert found == {
        ("C1", "An", "Business"): (2, ""),
        ("C2", "Bo", "Individual"): (1, "CONFLICTING_CUSTOMER"),
        ("C2", "Bo", None): (1, "INVALID_TYPE,CONFLICTING_CUSTOMER"),
        (None, "Cy", "Business"): (1, "MISSING_CUSTOMER_ID"),
        (None, "Di", "Business"): (1, "MISSING_CUSTOMER_ID"),
    }


def test_amounts_without_a_number_are_always_suspicious(spark):
    rows = [(i, None, float(a)) for i, a in enumerate([10, 11, 12, 13, 1000, "nan"])] + [(9, "A", float("inf")), (10, "B", 5.0)]
    found = outliers.outlying_amounts(spark.createDataFrame(rows, "order_id long, province string, amount double"))
    assert {(r.order_id, r.lower_quartile, r.upper_quartile) for r in found.collect()} == {(4, 11.0, 13.0), (5, 11.0, 13.0), (9, None, None)}


def test_publishing_again_sends_nothing(spark, scratch):
    first, second = ("1", "C1", "A", "5", "paid", "2024-01-01", "t"), ("1", "C1", "A", "6", "paid", "2024-01-01", "t")
    empty = ("",) * 7
    path = f"{scratch}/feed"
    publish_missing(orders(spark, first, first), spark.createDataFrame([], schemas.ENVELOPE), path)
    assert spark.read.parquet(path).count() == 1
    # An unreadable message carries no order, not even one without any text.
    broken = spark.createDataFrame([(b"", b"{cut", "order_feed", 0, 7, dt.datetime(2024, 1, 1), 0)], schemas.ENVELOPE)
    for expected in (3, 3):
        publish_missing(orders(spark, first, second, empty), broken.unionByName(spark.read.schema(schemas.ENVELOPE).parquet(path)), path)
        sent = spark.read.schema(schemas.ENVELOPE).parquet(path)
        assert sent.count() == expected == sent.select("offset").distinct().count()
    assert events.unpublished_orders(orders(spark, first, second, empty), sent).isEmpty()
