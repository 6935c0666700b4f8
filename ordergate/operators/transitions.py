"""How orders move between statuses over their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergate.operators.dedup import precedence, versioned_orders


def timed_versions(versions: DataFrame) -> DataFrame:
    """One row per order id and update time of versioned orders, leaving out rows that lack either.

    Of several rows with one update time, that which deduplication would keep counts.  They
    are merged before the shuffle, so exact repeats cost nothing.
    """
    timed = versions.where(F.col("order_id").isNotNull() & F.col("updated_at_ts").isNotNull())
    kept = timed.groupBy("order_id", "updated_at_ts").agg(F.min(precedence()).alias("_kept"))
    return kept.select("order_id", "updated_at_ts", "_kept.customer_id", "_kept.province", "_kept.amount", "_kept.status", "_kept.order_date")


def status_transitions(typed: DataFrame) -> DataFrame:
    """Per pair of statuses: how often orders changed from one to the other, how many orders did,
    and the mean hours from the earlier version to the later.  NULL is a status like any other."""
    by_time = Window.partitionBy("order_id").orderBy("updated_at_ts")
    # The time before is null for the first version only.
    steps = timed_versions(versioned_orders(typed)).select(
        "order_id",
        F.lag("status").over(by_time).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("updated_at_ts").over(by_time).alias("_before"),
        "updated_at_ts",
    )
    changed = steps.where(F.col("_before").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    seconds = F.timestamp_diff("SECOND", F.col("_before"), F.col("updated_at_ts"))
    # First per order, so that the distinct count needs no second pass over the changes.
    per_order = changed.groupBy("from_status", "to_status", "order_id").agg(F.count(F.lit(1)).alias("_n"), F.sum(seconds).alias("_seconds"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("_n").alias("changes"),
        F.count(F.lit(1)).alias("orders"),
        (F.sum("_seconds") / F.sum("_n") / 3600).alias("avg_hours"),
    )
