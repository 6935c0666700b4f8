"""Composable validation rules.

A :class:`Rule` is an error code plus a boolean Column that is true when a row
passes.  A NULL result counts as a failure, so rules never let unknown values
through.  :func:`error_reason` folds any list of rules into one projection that
joins the failed codes with commas, in rule order, and gives ``''`` (never
NULL) for a clean row.  Because rules are plain Columns they work unchanged on
batch and streaming DataFrames, and a user-supplied predicate (a Column, a
Python UDF or a pandas UDF) is just another rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.columns import as_column
from ordergate.functions.parse import is_calendar_date, trim_spaces

# Error codes written into error_reason.
INVALID_ORDER_ID = "INVALID_ORDER_ID"
INVALID_AMOUNT = "INVALID_AMOUNT"
INVALID_DATE = "INVALID_DATE"
MISSING_PROVINCE = "MISSING_PROVINCE"
CUSTOMER_NOT_FOUND = "CUSTOMER_NOT_FOUND"

ERROR_REASON = "error_reason"


@dataclass(frozen=True)
class Rule:
    """A named check: ``passes`` is true for a good row; NULL means the row fails."""

    code: str
    passes: Column

    def failed(self) -> Column:
        return ~F.coalesce(self.passes, F.lit(False))


def amount_ok(col="amount", finite_only: bool = False) -> Column:
    """Present and greater than zero. Never NULL.

    NaN and +Infinity count as greater than zero, as in Spark's ordering;
    ``finite_only`` rejects them too.
    """
    c = as_column(col)
    ok = c > 0
    if finite_only:
        ok = ok & ~F.isnan(c) & (c != float("inf"))
    return F.coalesce(ok, F.lit(False))


def date_ok(col="order_date") -> Column:
    """A real calendar date written exactly as yyyy-MM-dd. Never NULL."""
    return is_calendar_date(col)


def province_ok(col="province") -> Column:
    """Not NULL and not made only of U+0020 spaces. Never NULL."""
    return F.coalesce(trim_spaces(col) != "", F.lit(False))


def order_id_ok(col="order_id") -> Column:
    """The (already typed) order id is present. Never NULL."""
    return as_column(col).isNotNull()


def amount_rule(col="amount", finite_only: bool = False) -> Rule:
    return Rule(INVALID_AMOUNT, amount_ok(col, finite_only))


def date_rule(col="order_date") -> Rule:
    return Rule(INVALID_DATE, date_ok(col))


def province_rule(col="province") -> Rule:
    return Rule(MISSING_PROVINCE, province_ok(col))


def order_id_rule(col="order_id") -> Rule:
    return Rule(INVALID_ORDER_ID, order_id_ok(col))


def customer_rule(found_col="customer_found") -> Rule:
    """Passes when a preceding join flagged the customer as known (see operators.enrich)."""
    return Rule(CUSTOMER_NOT_FOUND, F.coalesce(as_column(found_col), F.lit(False)))


def custom_rule(code: str, predicate) -> Rule:
    """Wrap any boolean Column (including a UDF call) as a rule with the user's code."""
    return Rule(code, as_column(predicate))


def rules_first_set() -> list[Rule]:
    """Batch quality rules without deduplication: amount, date, province."""
    return [amount_rule(), date_rule(), province_rule()]


def rules_second_set() -> list[Rule]:
    """Rules applied to latest order versions: amount, date, known customer."""
    return [amount_rule(), date_rule(), customer_rule()]


def rules_event_set() -> list[Rule]:
    """Rules applied to order events: order id, amount, date, province."""
    return [order_id_rule(), amount_rule(), date_rule(), province_rule()]


def error_reason(rules: list[Rule]) -> Column:
    """Failed codes joined by ',' in rule order; '' for a clean row."""
    return F.concat_ws(",", *[F.when(r.failed(), F.lit(r.code)) for r in rules])


def tag_errors(df: DataFrame, rules: list[Rule], name: str = ERROR_REASON) -> DataFrame:
    """Append the error_reason column computed from ``rules``."""
    return df.withColumn(name, error_reason(rules))


def split_valid(tagged: DataFrame, name: str = ERROR_REASON) -> DataFrame:
    """Rows with no failed rule, without the reason column."""
    return tagged.filter(F.col(name) == "").drop(name)


def split_invalid(tagged: DataFrame, name: str = ERROR_REASON) -> DataFrame:
    """Rows with at least one failed rule, reason kept."""
    return tagged.filter(F.col(name) != "")
