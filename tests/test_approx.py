"""Sketch-based customer counts stay within 5% of the exact counts."""

from __future__ import annotations

from ordergate.plans import customer_queries


def within(estimates: dict, exact: dict, bound: float = 0.05) -> bool:
    return set(estimates) == set(exact) and all(
        abs(estimates[k] - exact[k]) <= bound * exact[k] for k in exact
    )


def test_batch_estimate(spark, odd_tables):
    est = {r.province: r.approx_customers for r in customer_queries.approx_customers_by_province(spark, odd_tables).collect()}
    exact = {r.province: r.total_customers
             for r in customer_queries.distinct_customers_by_province(spark, odd_tables).collect()}
    assert within(est, exact)
