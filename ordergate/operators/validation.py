"""Validation of typed orders with the first and second rule sets.

Tagging is a single projection: status is normalised and every rule is
evaluated in the same code-generated stage that reads the data.  Valid and
quarantined rows are two filters over the one tagged frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.functions.parse import normalize_status
from ordergate.functions.rules import (
    Rule,
    amount_ok,
    date_ok,
    rules_first_set,
    rules_second_set,
    tag_errors,
)
from ordergate.operators.enrich import flag_known_customers


def normalized_orders(typed: DataFrame) -> DataFrame:
    """The six order columns with status trimmed and upper-cased."""
    return typed.select(
        "order_id",
        "customer_id",
        "province",
        "amount",
        normalize_status("status").alias("status"),
        "order_date",
    )


def tag_first_set(typed: DataFrame, extra_rules: list[Rule] | None = None) -> DataFrame:
    """Every typed row with error_reason from amount, date and province rules (plus any extras)."""
    return tag_errors(normalized_orders(typed), rules_first_set() + list(extra_rules or []))


def rule_flags_failing(typed: DataFrame) -> DataFrame:
    """Rows, before deduplication, whose amount or order date fails, with one flag per rule."""
    flagged = typed.select(
        "order_id",
        "customer_id",
        "amount",
        "order_date",
        amount_ok("amount").alias("is_amount_valid"),
        date_ok("order_date").alias("is_date_valid"),
    )
    return flagged.filter(~F.col("is_amount_valid") | ~F.col("is_date_valid"))


def tag_second_set(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """Latest versions tagged with amount, date and unknown-customer failures.

    The customer check is a join against the distinct dimension keys; NULL
    order customers never match, so they fail the rule.
    """
    flagged = flag_known_customers(latest, customers, flag="customer_found")
    return tag_errors(flagged, rules_second_set()).drop("customer_found")
