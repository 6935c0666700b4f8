"""Seeded stand-in orders and planted faults, for exercising the rules at any size.

Both are pure expressions of a row's key and a seed (``xxhash64``), so they run in parallel
and give the same rows on every run and under any partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.rules import INVALID_AMOUNT, INVALID_DATE, MISSING_PROVINCE


def uniform(seed: int, salt: str, *keys) -> Column:
    """A deterministic number in [0, 1) from a seed, a salt and key columns."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def pick(options: list[str], u: Column) -> Column:
    """One of ``options`` chosen by a uniform number."""
    return F.element_at(F.array(*[F.lit(o) for o in options]), (u * len(options)).cast("int") + 1)


def _examples(export: DataFrame, column: str, count: int) -> list[str]:
    """Non-blank cells of up to ``count`` export rows, so that frequent values stay frequent."""
    cells = export.select(column, "order_id").where(F.trim(column) != "")
    return [r[0] for r in cells.orderBy(F.xxhash64("order_id", column), column).limit(count).collect()]


def synthesize_orders(export: DataFrame, orders: int, seed: int = 42, orders_per_customer: int = 25, examples: int = 500) -> DataFrame:
    """``orders`` clean orders as export text, in the likeness of an export.

    Provinces and statuses are drawn from up to ``examples`` cells of the export, spelled as
    there.  Customers grow in number with the orders.  Dates cover 2024, the version time
    lies within 90 days after the order, and amounts are whole thousands.
    """
    k = F.col("id")
    customers = max(1, orders // orders_per_customer)
    day = F.date_add(F.lit("2024-01-01").cast("date"), (uniform(seed, "day", k) * 366).cast("int"))
    later = F.date_add(day, (uniform(seed, "delay", k) * 90).cast("int"))
    second = (uniform(seed, "second", k) * 86_400).cast("int")
    clock = F.format_string("%02d:%02d:%02d", (second / 3600).cast("int"), (second / 60 % 60).cast("int"), second % 60)
    return export.sparkSession.range(1, orders + 1).select(
        k.cast("string").alias("order_id"),
        F.format_string("C%09d", (uniform(seed, "customer", k) * customers).cast("long") + 1).alias("customer_id"),
        pick(_examples(export, "province", examples) or ["?"], uniform(seed, "province", k)).alias("province"),
        ((uniform(seed, "amount", k) * 700).cast("int") * 1000 + 100_000).cast("string").alias("amount"),
        pick(_examples(export, "status", examples) or ["paid"], uniform(seed, "status", k)).alias("status"),
        day.cast("string").alias("order_date"),
        F.concat_ws(" ", later.cast("string"), clock).alias("updated_at"),
    )


#: Per rule, the column it judges and changes of a good cell that the rule must reject.
BREAKS: dict[str, tuple[str, tuple[Callable[[Column], Column], ...]]] = {
    INVALID_AMOUNT: ("amount", (lambda c: F.concat(c, F.lit("?")), lambda c: F.concat(F.lit("-"), F.trim(c)), lambda c: F.substring(c, 1, 0))),
    INVALID_DATE: ("order_date", (lambda c: F.regexp_replace(c, "-", "."), lambda c: F.regexp_replace(c, "..$", "32"))),
    MISSING_PROVINCE: ("province", (lambda c: F.regexp_replace(c, "(?s).", " "),)),
}


def inject_faults(rows: DataFrame, share: float = 0.125, seed: int = 42, key: str = "order_id") -> DataFrame:
    """Make about ``share`` of the rows break one rule each, chosen by a hash of the key.

    ``planted_fault`` is the code of the rule (NULL for an untouched row), so a test can check
    that validation catches each one.
    """
    k = F.col(key)
    fault = F.when(uniform(seed, "hit", k) < share, pick(list(BREAKS), uniform(seed, "rule", k)))
    changed = {}
    for code, (column, changes) in BREAKS.items():
        which = (uniform(seed, code, k) * len(changes)).cast("int")
        cell = F.col(column)
        for i, change in enumerate(changes):
            cell = F.when((fault == code) & (which == i), change(F.col(column))).otherwise(cell)
        changed[column] = cell.alias(column)
    return rows.select(*[changed.get(c, F.col(c)) for c in rows.columns], fault.alias("planted_fault"))
