"""Small helpers shared by the Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col) -> Column:
    """Accept a column name or a Column."""
    return col if isinstance(col, Column) else F.col(col)
