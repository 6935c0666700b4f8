"""The customer dimension put in order, and how customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions.parse import normalize_status

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "customer_type"]
TYPES = {"INDIVIDUAL": "Individual", "BUSINESS": "Business"}


def tag_customers(customers: DataFrame) -> DataFrame:
    """One row per different customer row with its number of copies and its faults.

    Names and types lose outer spaces, and types get their usual spelling.  Rows that share an id
    but differ are all conflicting, as nothing says which of them is right.
    """

    def trimmed(column: str):
        return F.nullif(F.trim(F.col(column)), F.lit(""))

    usual = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])[F.coalesce(normalize_status("customer_type"), F.lit(""))]
    clean = customers.select("customer_id", trimmed("customer_name").alias("customer_name"), F.coalesce(usual, trimmed("customer_type")).alias("customer_type"))
    rows = clean.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    # Rows without an id never conflict, so they are left out before ids meet in one task.
    has_id = F.coalesce(F.trim("customer_id") != "", F.lit(False))
    shared = rows.where(has_id).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    reasons = F.concat_ws(
        ",",
        F.when(~has_id, "MISSING_CUSTOMER_ID"),
        F.when(F.col("customer_name").isNull(), "MISSING_NAME"),
        F.when(~F.coalesce(F.col("customer_type").isin(*TYPES.values()), F.lit(False)), "INVALID_TYPE"),
        F.when(F.col("_rows").isNotNull(), "CONFLICTING_CUSTOMER"),
    )
    return rows.join(shared, "customer_id", "left").select(*CUSTOMER_COLUMNS, "copies", reasons.alias("error_reason"))


def retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in one month, how many ordered in each later month.

    ``orders`` have a customer_id and a valid order_date.
    """
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    # A customer has one row per month from here on, however many orders.
    monthly = orders.groupBy("customer_id", month).agg(F.count(F.lit(1)).alias("orders"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (
        monthly.select("month", "orders", first)
        .groupBy("cohort_month", later.alias("months_later"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"))
    )
    # Every customer of a cohort ordered in its first month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_later", "cohort_customers", "customers", "orders", (F.col("customers") / F.col("cohort_customers")).alias("retention")
    )
