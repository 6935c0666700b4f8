"""Orders over time: every version with the period in which it held, and what stood at the end of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergate.operators.dedup import versioned_orders
from ordergate.operators.transitions import timed_versions

CONTENT = ["customer_id", "province", "amount", "status", "order_date"]


def order_history(typed: DataFrame) -> DataFrame:
    """The versions of every order, each with the time from which and until which it held.

    Empty texts count as missing.  A version that repeats the one before it only prolongs it.
    The newest version has no end.
    """
    versions = versioned_orders(typed)
    texts = {f.name for f in versions.schema.fields if isinstance(f.dataType, T.StringType)}
    filled = versions.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in versions.columns])
    by_time = Window.partitionBy("order_id").orderBy("updated_at_ts")
    content = F.struct(*CONTENT)
    steps = timed_versions(filled).withColumn("_before", F.lag(content).over(by_time))
    changed = steps.where(~F.col("_before").eqNullSafe(content))
    return changed.select("order_id", *CONTENT, F.col("updated_at_ts").alias("valid_from"), F.lead("updated_at_ts").over(by_time).alias("valid_to"))


def orders_as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The orders as they stood at a time (without a zone), one row per order that existed then."""
    at = F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select("order_id", *CONTENT)


def daily_backlog(typed: DataFrame) -> DataFrame:
    """How many orders stood in each province and status at the end of each day with any update.

    An order enters a state on the day of its version and leaves it on the day of a later one, so
    the figures are running sums of a few changes per day; no order is repeated for every day.
    """
    versions = timed_versions(versioned_orders(typed)).withColumn("day", F.to_date("updated_at_ts"))
    last = versions.groupBy("order_id", "day").agg(F.max_by(F.struct("province", "status"), "updated_at_ts").alias("state"))
    left = last.withColumn("next_day", F.lead("day").over(Window.partitionBy("order_id").orderBy("day")))
    steps = F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("next_day").alias("day"), F.lit(-1).alias("n")))
    moves = left.select("state", F.explode(steps).alias("move"))
    changes = moves.where("move.day is not null").groupBy("state", F.col("move.day").alias("day")).agg(F.sum("move.n").alias("n"))
    # Days are numbered, so that a figure can be repeated until the next change.  The calendar bounds their number.
    days = changes.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    by_day = Window.partitionBy("state").orderBy("number")
    until = F.coalesce(F.lead("number").over(by_day), F.col("days") + 1)
    numbered = changes.join(days.withColumn("days", F.count(F.lit(1)).over(Window.partitionBy())), "day")
    totals = numbered.select("state", "number", F.sum("n").over(by_day).alias("orders"), until.alias("until")).where("orders > 0")
    daily = totals.select("state", "orders", F.explode(F.sequence("number", F.col("until").cast("int") - 1)).alias("number"))
    return daily.join(days, "number").select("day", "state.province", "state.status", "orders")
