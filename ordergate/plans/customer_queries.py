"""Queries over latest order versions joined to the customer dimension: the second rule set,
enrichment and the province report with its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.operators import dedup, enrich, events, profile, reports
from ordergate.operators.reports import code_counts, split_codes
from ordergate.plans import flows
from ordergate.plans.sql_common import (
    CUSTOMER_FOUND,
    ENRICHED,
    LATEST,
    REPORT_METRICS,
    STATUS_EXPR,
    TAGGED_FIRST,
    TAGGED_SECOND,
    VALIDATED,
    expr,
)
from ordergate.sources import tables


def customer_exists_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order customer text (NULL included) and whether the dimension knows it."""
    return enrich.customer_exists(tables.order_rows(spark, tables_dir), tables.customer_rows(spark, tables_dir))


CUSTOMER_EXISTS_RULE_SQL = f"""
SELECT customer_id, {expr(CUSTOMER_FOUND, 'o.customer_id')} AS found
FROM (SELECT DISTINCT customer_id FROM order_rows) o
"""


def tag_errors_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest versions tagged with amount, date and unknown-customer failures."""
    return flows.tagged_second(spark, tables_dir)


TAG_ERRORS_B_SQL = TAGGED_SECOND


def invalid_orders_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest versions failing the second rule set, with their reasons."""
    return flows.invalid_second(spark, tables_dir)


INVALID_ORDERS_B_SQL = f"SELECT * FROM ({TAGGED_SECOND}) t WHERE error_reason <> ''"


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest versions whose customer is NULL or missing from the dimension."""
    return enrich.orphan_orders(flows.latest(spark, tables_dir), tables.customer_rows(spark, tables_dir))


ORPHAN_ORDERS_SQL = f"""
SELECT order_id, customer_id FROM ({LATEST}) l WHERE NOT {expr(CUSTOMER_FOUND, 'l.customer_id')}
"""


def enrich_valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid latest orders with customer name, type and order level."""
    return flows.enriched(spark, tables_dir)


ENRICH_VALID_ORDERS_SQL = ENRICHED


def unmapped_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: enriched orders with no customer name."""
    return enrich.unmapped_count(flows.enriched(spark, tables_dir))


UNMAPPED_AUDIT_SQL = f"SELECT count(*) FILTER (WHERE customer_name IS NULL) AS unmapped FROM ({ENRICHED}) e"


def level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders per order level."""
    return reports.count_by(flows.enriched(spark, tables_dir), ["order_level"])


LEVEL_DISTRIBUTION_SQL = f"SELECT order_level, count(*) AS count FROM ({ENRICHED}) e GROUP BY order_level"


def total_valid_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the summed amount of all enriched orders (NULL when there are none)."""
    return flows.enriched(spark, tables_dir).agg(F.sum("amount").alias("total_amount"))


TOTAL_VALID_AMOUNT_SQL = f"SELECT sum(amount) AS total_amount FROM ({ENRICHED}) e"


def distinct_customers_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-NULL customers per province of the enriched orders."""
    return flows.enriched(spark, tables_dir).groupBy("province").agg(reports.total_customers())


DISTINCT_CUSTOMERS_BY_PROVINCE_SQL = f"""
SELECT province, count(DISTINCT customer_id) AS total_customers FROM ({ENRICHED}) e GROUP BY province
"""


def average_amount_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean amount per province of the enriched orders."""
    return flows.enriched(spark, tables_dir).groupBy("province").agg(reports.avg_amount())


AVERAGE_AMOUNT_BY_PROVINCE_SQL = f"SELECT province, avg(amount) AS avg_amount FROM ({ENRICHED}) e GROUP BY province"


def status_counts_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid (success) and cancelled (failure) orders per province of the enriched orders."""
    return flows.enriched(spark, tables_dir).groupBy("province").agg(reports.success_orders(), reports.failed_orders())


STATUS_COUNTS_BY_PROVINCE_SQL = f"""
SELECT province, count(*) FILTER (WHERE status = 'PAID') AS success_orders,
       count(*) FILTER (WHERE status = 'CANCELLED') AS failed_orders
FROM ({ENRICHED}) e GROUP BY province
"""


def province_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The province report over enriched valid orders, sorted by province."""
    return reports.province_report(flows.enriched(spark, tables_dir))


PROVINCE_REPORT_SQL = f"""
SELECT province, {REPORT_METRICS} FROM ({ENRICHED}) e GROUP BY province ORDER BY province NULLS FIRST
"""


def approx_customers_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct customer estimate per province, for inputs too large to count exactly."""
    return flows.enriched(spark, tables_dir).groupBy("province").agg(reports.approx_customers())


def customer_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six report metrics per customer type of the enriched orders."""
    return reports.group_report(flows.enriched(spark, tables_dir), ["customer_type"])


CUSTOMER_TYPE_REPORT_SQL = f"SELECT customer_type, {REPORT_METRICS} FROM ({ENRICHED}) e GROUP BY customer_type"


def province_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders per (province, order level)."""
    return reports.count_by(flows.enriched(spark, tables_dir), ["province", "order_level"])


PROVINCE_LEVEL_COUNTS_SQL = f"""
SELECT province, order_level, count(*) AS count FROM ({ENRICHED}) e GROUP BY province, order_level
"""


def customer_dim_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys held by several rows, with how many of those rows differ."""
    return dedup.duplicate_rows_per_key(tables.customer_rows(spark, tables_dir), "customer_id")


CUSTOMER_DIM_DUPLICATE_KEYS_SQL = """
SELECT customer_id, count(*) AS rows,
       count(DISTINCT (coalesce(customer_name, chr(0)) || chr(1) || (customer_name IS NULL)::VARCHAR || chr(1) ||
                       coalesce(customer_type, chr(0)) || chr(1) || (customer_type IS NULL)::VARCHAR)) AS distinct_rows
FROM customer_rows GROUP BY customer_id HAVING count(*) > 1
"""


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of both batch jobs, in two passes (one per rule set)."""
    first = profile.tagged_counts(flows.tagged_first(spark, tables_dir), "raw", "valid_a", "invalid_a")
    second = profile.tagged_counts(flows.tagged_second(spark, tables_dir), "deduplicated", "valid_b", "invalid_b")
    return first.unionByName(second)


STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS rows FROM order_rows
UNION ALL SELECT 'deduplicated', count(*) FROM ({LATEST}) l
UNION ALL SELECT 'valid_a', count(*) FROM ({TAGGED_FIRST}) a WHERE error_reason = ''
UNION ALL SELECT 'invalid_a', count(*) FROM ({TAGGED_FIRST}) a WHERE error_reason <> ''
UNION ALL SELECT 'valid_b', count(*) FROM ({TAGGED_SECOND}) b WHERE error_reason = ''
UNION ALL SELECT 'invalid_b', count(*) FROM ({TAGGED_SECOND}) b WHERE error_reason <> ''
"""


def error_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per failed code for each of the three rule sets."""
    validated = events.validate_events(events.decode_events(tables.order_events(spark, tables_dir)))
    return code_counts(
        split_codes(flows.invalid_first(spark, tables_dir), "A"),
        split_codes(flows.invalid_second(spark, tables_dir), "B"),
        split_codes(validated.filter(F.col("error_reason") != ""), "C"),
    )


ERROR_REASON_SUMMARY_SQL = f"""
SELECT rule_set, error_code, count(*) AS rows FROM (
  SELECT 'A' AS rule_set, unnest(string_split(error_reason, ',')) AS error_code
  FROM ({TAGGED_FIRST}) a WHERE error_reason <> ''
  UNION ALL
  SELECT 'B', unnest(string_split(error_reason, ',')) FROM ({TAGGED_SECOND}) b WHERE error_reason <> ''
  UNION ALL
  SELECT 'C', unnest(string_split(error_reason, ',')) FROM ({VALIDATED}) c WHERE error_reason <> ''
) codes GROUP BY rule_set, error_code
"""


def daily_province_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six report metrics per province and order date of the enriched valid orders."""
    return reports.group_report(flows.enriched(spark, tables_dir), ["province", "order_date"])


DAILY_PROVINCE_REPORT_SQL = f"""
SELECT province, order_date, {REPORT_METRICS} FROM ({ENRICHED}) e GROUP BY province, order_date
"""


def status_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw status spellings normalisation folds together, and how many rows of each reach the reports."""
    return profile.status_spellings(tables.order_rows(spark, tables_dir), flows.enriched(spark, tables_dir))


STATUS_SPELLING_REPORT_SQL = f"""
SELECT r.status_raw, r.status, r.rows, coalesce(e.n, 0) AS reported_rows
FROM (SELECT status AS status_raw, {expr(STATUS_EXPR, 'status')} AS status, count(*) AS rows FROM order_rows GROUP BY ALL) r
LEFT JOIN (SELECT status, count(*) AS n FROM ({ENRICHED}) x GROUP BY status) e ON e.status IS NOT DISTINCT FROM r.status
"""


def customer_dim_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing versions of one customer in the dimension, to settle before they multiply orders."""
    return enrich.dimension_conflicts(tables.customer_rows(spark, tables_dir))


CUSTOMER_DIM_CONFLICTS_SQL = """
WITH versions AS (
  SELECT customer_id, customer_name, customer_type, count(*) AS rows
  FROM customer_rows WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM versions WHERE customer_id IN (SELECT customer_id FROM versions GROUP BY customer_id HAVING count(*) > 1)
"""
