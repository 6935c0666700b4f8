"""Every query with expected-result SQL beside it gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ordergate.plans import customer_queries
from tests.compare import compare_query, duck


def test_report_is_sorted_by_province(spark, small_tables):
    con = duck(small_tables)
    assert compare_query(customer_queries.province_report(spark, small_tables), con,
                         customer_queries.PROVINCE_REPORT_SQL, ordered=True) is None
