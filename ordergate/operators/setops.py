"""Multiset comparison of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetric_difference(
    left: DataFrame,
    right: DataFrame,
    left_name: str = "left",
    right_name: str = "right",
    side: str = "side",
) -> DataFrame:
    """Rows occurring more often on one side, repeated by the surplus, tagged with that side.

    One aggregation over the union counts each distinct row on both sides
    (NULLs compare equal); identical repeats are combined on the map side, and
    only surplus rows are expanded again.  Empty output means the tables are
    equal as multisets.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counted = tagged.groupBy(*cols).agg((F.sum("_l") - F.sum("_r")).alias("_surplus"))
    uneven = counted.filter(F.col("_surplus") != 0)
    return uneven.select(
        F.when(F.col("_surplus") > 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias(side),
        *cols,
        F.explode(F.sequence(F.lit(1), F.abs(F.col("_surplus")))).alias("_copy"),
    ).drop("_copy")
