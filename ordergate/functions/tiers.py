"""Order value tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordergate.functions.columns import as_column

# Tier thresholds in đồng: HIGH from 500,000, MEDIUM from 200,000, otherwise LOW.
HIGH_FROM = 500000
MEDIUM_FROM = 200000


def order_level(col="amount", high_from: float = HIGH_FROM, medium_from: float = MEDIUM_FROM) -> Column:
    """HIGH / MEDIUM / LOW by amount; NULL amounts are LOW, NaN is above every number."""
    c = as_column(col)
    return (
        F.when(c >= high_from, F.lit("HIGH"))
        .when(c >= medium_from, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
