"""Amounts far outside the usual range of their group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _finite(amount: str) -> Column:
    return ~F.isnan(amount) & (F.abs(amount) < float("inf"))


def quartiles(orders: DataFrame, group: str, amount: str = "amount") -> DataFrame:
    """The exact quartiles of the finite amounts per group, each an amount that occurs.

    Equal amounts are counted first, so a large group is sorted by its different amounts only.
    """
    counts = orders.where(_finite(amount)).groupBy(group, amount).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    placed = counts.select(group, amount, F.sum("_n").over(whole.orderBy(amount)).alias("_upto"), F.sum("_n").over(whole).alias("_all"))

    def reached(quarters: int) -> Column:
        return F.min(F.when(F.col("_upto") * 4 >= F.col("_all") * quarters, F.col(amount)))

    return placed.groupBy(group).agg(reached(1).alias("lower_quartile"), reached(3).alias("upper_quartile"))


def outlying_amounts(orders: DataFrame, group: str = "province", amount: str = "amount", reach: float = 3.0) -> DataFrame:
    """Orders whose amount lies over ``reach`` times the quartile range outside the quartiles of their group.

    NaN and infinite amounts always do.  A missing group is a group of its own.
    """
    ranges = quartiles(orders, group, amount).withColumnRenamed(group, "_group")
    low, high = F.col("lower_quartile"), F.col("upper_quartile")
    outside = (F.col(amount) > high + reach * (high - low)) | (F.col(amount) < low - reach * (high - low))
    joined = orders.join(ranges, F.col(group).eqNullSafe(F.col("_group")), "left").drop("_group")
    return joined.where(~_finite(amount) | outside)
