"""Queries over the order export alone: typing, single rules, the first rule set and deduplication.

Every query takes a SparkSession and the folder holding the tables and returns
a lazy DataFrame.  Expected-result SQL constants beside them state the same results
in DuckDB's dialect for tests.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ordergate.functions.parse import normalize_status as normalize_status_col
from ordergate.functions.parse import to_amount, to_order_id
from ordergate.functions.rules import amount_ok, custom_rule, date_ok, province_ok
from ordergate.functions.tiers import order_level
from ordergate.operators import dedup, profile, reports, synth, transitions, validation
from ordergate.plans import flows
from ordergate.plans.sql_common import (
    AMOUNT_EXPR,
    AMOUNT_OK_EXPR,
    DATE_OK_EXPR,
    LATEST,
    LEVEL_EXPR,
    ORDER_ID_EXPR,
    PROVINCE_OK_EXPR,
    REPORT_METRICS,
    STATUS_EXPR,
    TAGGED_FIRST,
    TYPED_ORDERS,
    VALID_FIRST,
    VERSIONED,
    expr,
)
from ordergate.sources import tables
from ordergate.sources.orders import text_orders


def typed_order_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order export under its declared types; bad cells become NULL, rows are kept."""
    return flows.typed(spark, tables_dir)


TYPED_ORDER_SCAN_SQL = TYPED_ORDERS


def text_order_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column as text with NULL cells as ''; fails on an empty export."""
    return text_orders(tables.order_rows(spark, tables_dir))


TEXT_ORDER_SCAN_SQL = """
SELECT coalesce(order_id, '') AS order_id, coalesce(customer_id, '') AS customer_id,
       coalesce(province, '') AS province, coalesce(amount, '') AS amount, coalesce(status, '') AS status,
       coalesce(order_date, '') AS order_date, coalesce(updated_at, '') AS updated_at
FROM order_rows
"""


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw status with its normalised form."""
    raw = tables.order_rows(spark, tables_dir).select(F.col("status").alias("status_raw")).distinct()
    return raw.select("status_raw", normalize_status_col("status_raw").alias("status"))


NORMALIZE_STATUS_SQL = f"""
SELECT status AS status_raw, {expr(STATUS_EXPR, 'status')} AS status
FROM (SELECT DISTINCT status FROM order_rows) s
"""


def amount_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw amount text, its typed value and whether it is a valid amount."""
    raw = tables.order_rows(spark, tables_dir).select(F.col("amount").alias("amount_raw")).distinct()
    typed = raw.select("amount_raw", to_amount("amount_raw").alias("amount"))
    return typed.withColumn("valid", amount_ok("amount"))


AMOUNT_RULE_SQL = f"""
SELECT amount_raw, amount, {expr(AMOUNT_OK_EXPR, 'amount')} AS valid
FROM (SELECT amount AS amount_raw, {expr(AMOUNT_EXPR, 'amount')} AS amount
      FROM (SELECT DISTINCT amount FROM order_rows) a) t
"""


def date_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw order date and whether it is a real yyyy-MM-dd date."""
    raw = tables.order_rows(spark, tables_dir).select("order_date").distinct()
    return raw.withColumn("valid", date_ok("order_date"))


DATE_RULE_SQL = f"""
SELECT order_date, {expr(DATE_OK_EXPR, 'order_date')} AS valid
FROM (SELECT DISTINCT order_date FROM order_rows) d
"""


def province_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw province and whether it is present (not NULL, not blank)."""
    raw = tables.order_rows(spark, tables_dir).select("province").distinct()
    return raw.withColumn("valid", province_ok("province"))


PROVINCE_RULE_SQL = f"""
SELECT province, {expr(PROVINCE_OK_EXPR, 'province')} AS valid
FROM (SELECT DISTINCT province FROM order_rows) p
"""


def order_id_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw order id text, its 64-bit value and whether it is an integer id."""
    raw = tables.order_rows(spark, tables_dir).select(F.col("order_id").alias("order_id_raw")).distinct()
    typed = raw.select("order_id_raw", to_order_id("order_id_raw").alias("order_id"))
    return typed.withColumn("valid", F.col("order_id").isNotNull())


ORDER_ID_RULE_SQL = f"""
SELECT order_id_raw, order_id, order_id IS NOT NULL AS valid
FROM (SELECT order_id AS order_id_raw, {expr(ORDER_ID_EXPR, 'order_id')} AS order_id
      FROM (SELECT DISTINCT order_id FROM order_rows) o) t
"""


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: NULL cells per column of the typed export, typing failures included."""
    return profile.null_profile(flows.typed(spark, tables_dir))


NULL_PROFILE_SQL = f"""
SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id,
       count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
       count(*) FILTER (WHERE province IS NULL) AS province,
       count(*) FILTER (WHERE amount IS NULL) AS amount,
       count(*) FILTER (WHERE status IS NULL) AS status,
       count(*) FILTER (WHERE order_date IS NULL) AS order_date,
       count(*) FILTER (WHERE updated_at IS NULL) AS updated_at
FROM ({TYPED_ORDERS}) t
"""


def order_level_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct typed amount with its order level."""
    amounts = flows.typed(spark, tables_dir).select("amount").distinct()
    return amounts.withColumn("order_level", order_level("amount"))


ORDER_LEVEL_TIER_SQL = f"""
SELECT amount, {expr(LEVEL_EXPR, 'amount')} AS order_level
FROM (SELECT DISTINCT amount FROM ({TYPED_ORDERS}) t) a
"""


def tag_errors_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row tagged with amount, date and province failures."""
    return flows.tagged_first(spark, tables_dir)


TAG_ERRORS_A_SQL = TAGGED_FIRST


def valid_orders_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows passing the first rule set, without the reason column."""
    return flows.valid_first(spark, tables_dir)


VALID_ORDERS_A_SQL = VALID_FIRST


def invalid_orders_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing the first rule set, with their reasons."""
    return flows.invalid_first(spark, tables_dir)


INVALID_ORDERS_A_SQL = f"SELECT * FROM ({TAGGED_FIRST}) t WHERE error_reason <> ''"


def rule_flags_failing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row, before deduplication, whose amount or date fails, with both rule flags."""
    return validation.rule_flags_failing(flows.typed(spark, tables_dir))


RULE_FLAGS_FAILING_SQL = f"""
SELECT order_id, customer_id, amount, order_date, is_amount_valid, is_date_valid
FROM (SELECT order_id, customer_id, amount, order_date,
             {expr(AMOUNT_OK_EXPR, 'amount')} AS is_amount_valid,
             {expr(DATE_OK_EXPR, 'order_date')} AS is_date_valid
      FROM ({TYPED_ORDERS}) t) f
WHERE NOT is_amount_valid OR NOT is_date_valid
"""


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order ids held by more than one row, with their row counts."""
    return dedup.duplicate_keys(flows.typed(spark, tables_dir), ["order_id"])


DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, count(*) AS rows FROM ({TYPED_ORDERS}) t GROUP BY order_id HAVING count(*) > 1
"""


def dedup_latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each order id."""
    return flows.latest(spark, tables_dir)


DEDUP_LATEST_ORDERS_SQL = LATEST


def superseded_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that deduplication drops: older versions and exact repeats of kept rows."""
    return dedup.superseded_versions(flows.typed(spark, tables_dir))


SUPERSEDED_ORDER_VERSIONS_SQL = f"SELECT * FROM ({VERSIONED}) v EXCEPT ALL SELECT * FROM ({LATEST}) l"


def count_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders of the first rule set per province text."""
    return reports.count_by(flows.valid_first(spark, tables_dir), ["province"])


COUNT_BY_PROVINCE_SQL = f"SELECT province, count(*) AS count FROM ({VALID_FIRST}) v GROUP BY province"


def amount_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed amount of valid orders of the first rule set per province text."""
    return reports.sum_by(flows.valid_first(spark, tables_dir), ["province"])


AMOUNT_BY_PROVINCE_SQL = f"SELECT province, sum(amount) AS total_amount FROM ({VALID_FIRST}) v GROUP BY province"


def province_report_rules_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six report metrics per province over the first rule set's valid orders."""
    return reports.province_report(flows.valid_first(spark, tables_dir))


PROVINCE_REPORT_RULES_A_SQL = f"""
SELECT province, {REPORT_METRICS} FROM ({VALID_FIRST}) v GROUP BY province ORDER BY province NULLS FIRST
"""


# Example of a user-supplied rule: customer ids must be 'C' followed by nine digits.
CUSTOMER_ID_PATTERN = r"C[0-9]{9}"
INVALID_CUSTOMER_ID = "INVALID_CUSTOMER_ID"


@pandas_udf(T.BooleanType())
def customer_id_well_formed(ids: pd.Series) -> pd.Series:
    """Vectorised user predicate: a customer id is 'C' and nine ASCII digits."""
    return ids.str.fullmatch(CUSTOMER_ID_PATTERN).fillna(False).astype(bool)


def custom_rule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First rule set plus a user-supplied Python predicate, tagged with the user's code.

    The predicate is an Arrow-batched pandas UDF; the built-in rules stay
    native expressions in the same projection.
    """
    rule = custom_rule(INVALID_CUSTOMER_ID, customer_id_well_formed(F.col("customer_id")))
    return validation.tag_first_set(flows.typed(spark, tables_dir), [rule])


CUSTOM_RULE_VALIDATION_SQL = f"""
SELECT order_id, customer_id, province, amount, {expr(STATUS_EXPR, 'status')} AS status, order_date,
       concat_ws(',',
         CASE WHEN NOT {expr(AMOUNT_OK_EXPR, 'amount')} THEN 'INVALID_AMOUNT' END,
         CASE WHEN NOT {expr(DATE_OK_EXPR, 'order_date')} THEN 'INVALID_DATE' END,
         CASE WHEN NOT {expr(PROVINCE_OK_EXPR, 'province')} THEN 'MISSING_PROVINCE' END,
         CASE WHEN NOT coalesce(regexp_full_match(customer_id, 'C[0-9]{{9}}'), false)
              THEN 'INVALID_CUSTOMER_ID' END) AS error_reason
FROM ({TYPED_ORDERS}) typed
"""


def province_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province texts of the export that differ only by case or surrounding spaces, with row counts."""
    return profile.spelling_variants(tables.order_rows(spark, tables_dir), "province")


PROVINCE_SPELLING_VARIANTS_SQL = """
WITH texts AS (SELECT province, count(*) AS rows FROM order_rows WHERE province IS NOT NULL GROUP BY province),
keyed AS (SELECT lower(trim(province, ' ')) AS variant_key, province, rows FROM texts)
SELECT variant_key, province, rows FROM keyed
WHERE variant_key IN (SELECT variant_key FROM keyed GROUP BY variant_key HAVING count(*) > 1)
"""


def synthesize_orders(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """As many seeded stand-in orders as the export has rows, as export text."""
    export = tables.order_rows(spark, tables_dir)
    return synth.synthesize_orders(export, export.count(), seed=seed)


def inject_faults(spark: SparkSession, tables_dir: str, share: float = 0.125, seed: int = 42) -> DataFrame:
    """The export with a share of rows corrupted by planted faults, each row naming its fault."""
    return synth.inject_faults(tables.order_rows(spark, tables_dir), share=share, seed=seed)


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, in how many orders and after how many hours orders changed from one status to another."""
    return transitions.status_transitions(flows.typed(spark, tables_dir))


# The newest version per order id and update time.
TIMED_VERSIONS_SQL = f"""
SELECT * FROM ({VERSIONED}) v WHERE order_id IS NOT NULL AND updated_at_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, updated_at_ts ORDER BY customer_id ASC NULLS LAST,
  province ASC NULLS LAST, amount ASC NULLS LAST, status ASC NULLS LAST, order_date ASC NULLS LAST) = 1
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS changes, count(DISTINCT order_id) AS orders,
       avg(date_diff('second', before, updated_at_ts) / 3600.0) AS avg_hours
FROM (
  SELECT order_id, updated_at_ts, status AS to_status, lag(status) OVER w AS from_status, lag(updated_at_ts) OVER w AS before
  FROM ({TIMED_VERSIONS_SQL}) t WINDOW w AS (PARTITION BY order_id ORDER BY updated_at_ts)
) s WHERE before IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY from_status, to_status
"""
