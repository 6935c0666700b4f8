"""Strict text-to-value parsing as native Column expressions.

Raw exports carry every cell as text.  These builders turn text into typed
values with exactly the accepted grammar: a regular expression guards each
``try_cast`` so Spark's lenient casts (trimming, ``1d`` suffixes, hex floats,
``1.5`` truncation) never let a malformed cell through.  Everything stays a
JVM expression, so the work is vectorised and code-generated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordergate.functions.columns import as_column

# Optional sign followed only by ASCII digits (order ids).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Special double spellings accepted in amounts.
NAN_TEXT = r"\A[+-]?NaN\z"
POS_INF_TEXT = r"\A[+]?(Inf|Infinity)\z"
NEG_INF_TEXT = r"\A-(Inf|Infinity)\z"
# yyyy-MM-dd with a month 01-12 and a day 01-31; month lengths are checked separately.
DATE_TEXT = r"\A[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"
# yyyy-MM-dd HH:mm:ss with a real clock time.
DATETIME_TEXT = (
    r"\A[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def trim_spaces(col) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(as_column(col))


def to_order_id(col) -> Column:
    """64-bit order id when the text is a signed run of ASCII digits within range, else NULL."""
    c = as_column(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def to_amount(col) -> Column:
    """Double from decimal text (spaces trimmed); NaN and infinities by name; else NULL."""
    t = trim_spaces(col)
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
        .when(t.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(t.rlike(POS_INF_TEXT), F.lit(float("inf")))
        .when(t.rlike(NEG_INF_TEXT), F.lit(float("-inf")))
    )


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def _real_date(text: Column) -> Column:
    """True when the first ten characters, already shape-checked as yyyy-MM-dd, name a real
    proleptic date (year 0001 or later, day within its month)."""
    year = F.substring(text, 1, 4).cast("int")
    month = F.substring(text, 6, 2).cast("int")
    day = F.substring(text, 9, 2).cast("int")
    return (year >= 1) & (day <= _days_in_month(year, month))


def _date_parts(text: Column) -> list[Column]:
    return [F.substring(text, start, 2 if start > 1 else 4).cast("int") for start in (1, 6, 9)]


def is_calendar_date(col) -> Column:
    """True exactly when the text is a real date written as yyyy-MM-dd (years 0001-9999).

    Never NULL: a NULL text is not a date.  The calendar check runs only on
    text that already has the exact shape, so its casts cannot fail.
    """
    c = as_column(col)
    return F.when(c.rlike(DATE_TEXT), _real_date(c)).otherwise(F.lit(False))


def to_calendar_date(col) -> Column:
    """DateType value of a text that passes :func:`is_calendar_date`, else NULL."""
    c = as_column(col)
    return F.when(is_calendar_date(c), F.make_date(*_date_parts(c)))


def to_wall_clock(col) -> Column:
    """TimestampNTZ of a text written exactly as yyyy-MM-dd HH:mm:ss with a real date, else NULL."""
    c = as_column(col)
    clock = [F.substring(c, start, 2).cast("int") for start in (12, 15, 18)]
    return F.when(
        c.rlike(DATETIME_TEXT),
        F.when(_real_date(c), F.make_timestamp_ntz(*_date_parts(c), *clock)),
    )


def normalize_status(col) -> Column:
    """Status with surrounding U+0020 spaces removed, then upper-cased; NULL stays NULL."""
    return F.upper(trim_spaces(col))
