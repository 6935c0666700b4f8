"""Grouped reports over orders.

All metrics of a report come from one ``groupBy().agg()``: Spark computes
partial aggregates on the map side, so a hot group (a province or customer
holding a large share of rows) arrives at the final aggregation as one partial
row per map task.  The exact distinct customer count is planned as a two-level
aggregation (group, customer) then (group), which splits a hot group the same
way; the approximate variant keeps a fixed-size HyperLogLog sketch per group instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.columns import as_column

PAID = "PAID"
CANCELLED = "CANCELLED"

# Size of the customer sketch: 2^16 HyperLogLog registers (at most 32 KiB per group)
# give a relative standard error of about 0.4%, keeping estimates well inside 5%.
SKETCH_LG_K = 16


def total_orders() -> Column:
    return F.count(F.lit(1)).alias("total_orders")


def total_customers(customer="customer_id") -> Column:
    return F.count_distinct(as_column(customer)).alias("total_customers")


def approx_customers(customer="customer_id", lg_k: int = SKETCH_LG_K) -> Column:
    """Distinct-count estimate from a HyperLogLog sketch kept as one binary value per group.

    The sketch has a fixed maximum size whatever the group's cardinality, and
    repeated values never change it, so replays cannot inflate the estimate.
    Ids enter as 64-bit hashes: the sketch would skip an empty string, which
    is a distinct customer text; NULL stays NULL and is not counted.
    """
    c = as_column(customer)
    sketch = F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k)
    return F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers")


def total_amount(amount="amount") -> Column:
    return F.sum(as_column(amount)).alias("total_amount")


def avg_amount(amount="amount") -> Column:
    return F.avg(as_column(amount)).alias("avg_amount")


def success_orders(status="status") -> Column:
    return F.count_if(as_column(status) == PAID).alias("success_orders")


def failed_orders(status="status") -> Column:
    return F.count_if(as_column(status) == CANCELLED).alias("failed_orders")


def report_metrics() -> list[Column]:
    """The six report metrics, in report column order."""
    return [total_orders(), total_customers(), total_amount(), avg_amount(), success_orders(), failed_orders()]


def group_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """The six report metrics per group; NULL and '' keys are groups of their own."""
    return df.groupBy(*keys).agg(*report_metrics())


def province_report(enriched: DataFrame) -> DataFrame:
    """Report per province, sorted by province in byte order with NULL first."""
    return sorted_by(group_report(enriched, ["province"]), ["province"])


def approx_group_report(df: DataFrame, keys: list[str], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Report whose customer count is a bounded-size sketch estimate."""
    return df.groupBy(*keys).agg(
        total_orders(), approx_customers(lg_k=lg_k), total_amount(), avg_amount(), success_orders(), failed_orders()
    )


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: list[str], measure: str = "amount", name: str = "total_amount") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def sorted_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending byte-order sort, NULL first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def split_codes(invalid: DataFrame, rule_set: str, reason: str = "error_reason") -> DataFrame:
    """One row per (quarantined row, failed code), tagged with the rule set name."""
    return invalid.select(
        F.lit(rule_set).alias("rule_set"),
        F.explode(F.split(F.col(reason), ",")).alias("error_code"),
    )


def code_counts(*tagged_codes: DataFrame) -> DataFrame:
    """Rows per (rule_set, error_code) over any number of :func:`split_codes` outputs."""
    codes = tagged_codes[0]
    for other in tagged_codes[1:]:
        codes = codes.unionByName(other)
    return codes.groupBy("rule_set", "error_code").agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, for a person to look at.

    With ``order_by`` the rows are the first in that order (a top-n sort that
    keeps only n rows per task); without it, any n rows.
    """
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)
