"""Latest-version deduplication and duplicate detection.

The latest version of each order is the top row of a window per order id under
a total order: newest version time first (unparseable times last), then the
remaining columns as tie-breakers.  A total order makes the winner independent
of file position and partitioning.  Spark plans ``row_number() == 1`` as a
partial top-1 before the shuffle (``WindowGroupLimit``), so an order id with
very many versions, or the group of all NULL ids, is cut down on the map side
and never ships all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions.parse import normalize_status, to_wall_clock

TIE_BREAKERS = ["customer_id", "province", "amount", "status", "order_date", "updated_at"]


def versioned_orders(typed: DataFrame) -> DataFrame:
    """Typed orders with status normalised and the version time parsed as a wall-clock time."""
    return typed.select(
        "order_id",
        "customer_id",
        "province",
        "amount",
        normalize_status("status").alias("status"),
        "order_date",
        "updated_at",
        to_wall_clock("updated_at").alias("updated_at_ts"),
    )


def latest_per_key(
    df: DataFrame,
    key: str = "order_id",
    version_col: str = "updated_at_ts",
    tie_breakers: list[str] | None = None,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Keep one row per key: greatest version (NULL lowest), ties to the smallest other columns.

    By default all rows with a NULL key form one group and collapse to one
    row; with ``keep_null_keys`` they pass through untouched instead, since a
    missing id says nothing about which rows are versions of each other.
    """
    ties = TIE_BREAKERS if tie_breakers is None else tie_breakers
    order = [F.col(version_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties]
    w = Window.partitionBy(key).orderBy(*order)
    keyed = df.filter(F.col(key).isNotNull()) if keep_null_keys else df
    latest = keyed.withColumn("_version_rank", F.row_number().over(w)).filter(F.col("_version_rank") == 1).drop(
        "_version_rank"
    )
    if keep_null_keys:
        latest = latest.unionByName(df.filter(F.col(key).isNull()))
    return latest


def precedence(version_col: str = "updated_at_ts", tie_breakers: list[str] | None = None) -> Column:
    """A struct whose minimum belongs to the row that :func:`latest_per_key` keeps.

    Aggregations and streaming state can thus pick the latest version without a window.  Its
    last fields are the tie-breakers themselves.
    """
    ties = TIE_BREAKERS if tie_breakers is None else tie_breakers
    before_end = F.timestamp_diff("SECOND", F.col(version_col), F.lit("9999-12-31 23:59:59").cast("timestamp_ntz"))
    parts = [F.col(version_col).isNull().alias("_no_time"), before_end.alias("_age")]
    for c in ties:
        parts += [F.col(c).isNull().alias(f"_no_{c}"), F.col(c)]
    return F.struct(*parts)


def latest_orders(typed: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """The latest version of every order id (all NULL ids form one group unless kept apart)."""
    return latest_per_key(versioned_orders(typed), keep_null_keys=keep_null_keys)


def superseded_versions(typed: DataFrame) -> DataFrame:
    """Rows that deduplication drops: all versioned rows minus one copy of each kept row.

    Equal rows are counted once, on the map side first, and Spark reuses that shuffle for both
    the kept rows and the subtraction.  Rows are then spread by all their columns, so the
    versions of a hot order id don't meet in one task.
    """
    versioned = versioned_orders(typed)
    cols = versioned.columns
    counted = versioned.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # The sum is not needed, but asking for it leaves the counted rows as they are for reuse.
    kept = counted.groupBy("order_id").agg(F.min(F.struct(precedence().alias("order"), "updated_at_ts")).alias("_kept"), F.sum("_copies").alias("_all"))
    taken = kept.select("order_id", *[F.col(f"_kept.order.{c}") for c in TIE_BREAKERS], "_kept.updated_at_ts", F.when(F.col("_all") > 0, -1).alias("_copies"))
    left = counted.unionByName(taken).groupBy(*cols).agg(F.sum("_copies").alias("_copies"))
    again = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    return left.where(F.col("_copies") > 0).select(*cols, again).drop("_copy")


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "rows") -> DataFrame:
    """Key values held by more than one row, with their row counts (NULL keys group together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def duplicate_rows_per_key(df: DataFrame, key: str, count_name: str = "rows", distinct_name: str = "distinct_rows") -> DataFrame:
    """Keys held by several rows, with the row count and how many of those rows differ.

    Rows are first collapsed to (row, copies) so a key with millions of exact
    repeats costs one row per distinct version in the second aggregation.
    """
    cols = df.columns
    per_version = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_version.groupBy(key).agg(
        F.sum("_copies").cast("long").alias(count_name),
        F.count(F.lit(1)).alias(distinct_name),
    )
    return per_key.filter(F.col(count_name) > 1)
