"""Data profiles and stage counts, each in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordergate.functions.parse import normalize_status
from ordergate.functions.rules import ERROR_REASON


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: per column, how many cells are NULL (typing failures included)."""
    return df.agg(*_null_counts(columns or df.columns))


def _null_counts(columns: list[str]) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(c) for c in columns]


def observe_nulls(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach the null profile of ``df`` to the next action on it, which saves a pass of its own."""
    observation = Observation()
    return df.observe(observation, *_null_counts(df.columns)), observation


def observed_null_profile(spark: SparkSession, observation: Observation, columns: list[str]) -> DataFrame:
    """The row that :func:`null_profile` gives, from an observed action."""
    counts = observation.get
    return spark.createDataFrame([tuple(counts[c] for c in columns)], ", ".join(f"`{c}` long" for c in columns))


def tagged_counts(tagged: DataFrame, total: str, valid: str, invalid: str, reason: str = ERROR_REASON) -> DataFrame:
    """(stage, rows) for the whole tagged frame, its valid and its invalid part, in one pass."""
    wide = tagged.agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(F.col(reason) == "").alias(valid),
        F.count_if(F.col(reason) != "").alias(invalid),
    )
    return wide.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(name).alias("stage"), F.col(name).alias("rows")) for name in (total, valid, invalid)]
            )
        ).alias("s")
    ).select("s.stage", "s.rows")


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Texts of ``column`` that differ only by case or surrounding spaces, with their row counts.

    Texts are keyed by their trimmed, lower-cased form; only keys held by two
    or more different texts are listed, one row per text.  The count per text
    is aggregated first, so a frequent text costs one row in the second step.
    """
    per_text = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).filter(F.col(column).isNotNull())
    keyed = per_text.withColumn("variant_key", F.lower(F.trim(F.col(column))))
    spread = keyed.groupBy("variant_key").agg(F.count(F.lit(1)).alias("_texts"))
    return (
        keyed.join(spread.filter(F.col("_texts") > 1), "variant_key", "left_semi")
        .select("variant_key", column, "rows")
    )


def status_spellings(raw: DataFrame, reported: DataFrame, column: str = "status") -> DataFrame:
    """Every raw status text with its normalised form, its rows, and the reported rows of that form.

    Both sides are counted before the join, which then holds one row per text.
    NULL is a text of its own and equals NULL.
    """
    spellings = (
        raw.groupBy(F.col(column).alias("status_raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("status", normalize_status("status_raw"))
    )
    in_reports = reported.groupBy(F.col(column).alias("_status")).agg(F.count(F.lit(1)).alias("_reported"))
    return spellings.join(in_reports, F.col("status").eqNullSafe(F.col("_status")), "left").select(
        "status_raw", "status", "rows", F.coalesce("_reported", F.lit(0)).alias("reported_rows")
    )
