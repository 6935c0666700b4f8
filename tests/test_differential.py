"""Differential tests: random small exports built from odd cells give the same results in Spark
and in the expected-result SQL run by DuckDB."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordergate.plans import customer_queries, order_queries
from ordergate.plans.sql_common import LATEST, TAGGED_FIRST, TAGGED_SECOND, TYPED_ORDERS
from tests.compare import compare_query, duck

# Made-up cell values for the tests, mixing clean text with the faults exports carry.
ORDER_IDS = ["1", "2", "3", "007", "+4", "-5", "x6", " 7", "8.5", "", None, "9223372036854775808"]
CUSTOMERS = ["C1", "C2", "c1", " C1", "", None, "C9"]
PROVINCES = ["Bắc Lạc", "Bắc Lạc ", "bắc lạc", "HLX", "Hlx", "", "  ", None]
AMOUNTS = ["238000", "238000.0", " 300000 ", "1.2e5", "-0", "0", "0.0", "-50000", "abc", "", None, "NaN",
           "Infinity", "12O000", "1,200,000", "250000.5", "5.", ".5", "99999999999"]
STATUSES = [" Paid ", "paid", "PAID", "Cancelled", "pending", "refunded", "", None, "\tpaid", "PAID "]
DATES = ["2024-02-29", "2023-02-29", "2024-06-31", "2024-1-9", "2024-01- 5", " 2024-03-01", "2024-03-01 ",
         "0000-01-01", "05/01/2024", "２０２４-01-05", "", None, "2024-12-31"]
UPDATED = ["2024-03-01 10:00:00", "2024-03-01 10:00:00", "2024-03-02 09:00:00", "2024-03-01T10:00:00",
           "2024-03-01", "2024-02-30 10:00:00", "2024-03-01 24:00:00", "", None]

row = st.tuples(*[st.sampled_from(v) for v in (ORDER_IDS, CUSTOMERS, PROVINCES, AMOUNTS, STATUSES, DATES, UPDATED)])
COLUMNS = ["order_id", "customer_id", "province", "amount", "status", "order_date", "updated_at"]
DIMENSION = [("C1", "An", "Individual"), ("C1", "An", "Individual"), ("C2", "Bình", None), (None, "Ghost", "Business")]


def write_tables(rows) -> str:
    folder = tempfile.mkdtemp(prefix="differential-")
    orders = pa.table({c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(COLUMNS)})
    pq.write_table(orders, os.path.join(folder, "order_rows.parquet"))
    dim = pa.table({c: pa.array([d[i] for d in DIMENSION], pa.string())
                    for i, c in enumerate(["customer_id", "customer_name", "customer_type"])})
    pq.write_table(dim, os.path.join(folder, "customer_rows.parquet"))
    return folder


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_spark_matches_expected_sql_on_random_exports(spark, rows):
    folder = write_tables(rows)
    con = duck(folder)
    checks = [
        (order_queries.typed_order_scan, TYPED_ORDERS),
        (order_queries.tag_errors_a, TAGGED_FIRST),
        (order_queries.dedup_latest_orders, LATEST),
        (customer_queries.tag_errors_b, TAGGED_SECOND),
        (customer_queries.province_report, customer_queries.PROVINCE_REPORT_SQL),
        (order_queries.superseded_order_versions, order_queries.SUPERSEDED_ORDER_VERSIONS_SQL),
    ]
    for query, sql in checks:
        assert compare_query(query(spark, folder), con, sql) is None, query.__name__


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_laws_hold_on_random_exports(spark, rows):
    folder = write_tables(rows)
    tagged = order_queries.tag_errors_a(spark, folder)
    valid = tagged.filter("error_reason = ''").count()
    assert valid + tagged.filter("error_reason <> ''").count() == len(rows)
    latest = order_queries.dedup_latest_orders(spark, folder)
    assert latest.count() == latest.select("order_id").distinct().count()
    assert latest.count() + order_queries.superseded_order_versions(spark, folder).count() == len(rows)
