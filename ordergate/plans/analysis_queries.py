"""Queries over orders as they changed, over the customer dimension as a whole, and for unusual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergate import schemas
from ordergate.functions.rules import split_valid
from ordergate.operators import customers, events, history, outliers
from ordergate.plans import flows
from ordergate.plans.order_queries import TIMED_VERSIONS_SQL
from ordergate.plans.sql_common import AMOUNT_EXPR, DECODED, ORDER_ID_EXPR, STATUS_EXPR, TAGGED_SECOND, WALL_CLOCK_EXPR, expr
from ordergate.session import dataset_tag, job_dir
from ordergate.sinks import files
from ordergate.sources import tables
from ordergate.sources.orders import typed_orders

STATE = "state"
TAGGED_CUSTOMER = T.StructType(
    [T.StructField(c, T.StringType()) for c in customers.CUSTOMER_COLUMNS]
    + [T.StructField("copies", T.LongType()), T.StructField("error_reason", T.StringType()), T.StructField(STATE, T.StringType())]
)


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order, from export and topic, with the period in which it held.

    The history is written as a dataset; ``history.orders_as_of`` gives the orders of a chosen time.
    """
    columns = schemas.ORDER_TEXT.fieldNames()
    exported = tables.order_rows(spark, tables_dir).select(*columns)
    published = events.decode_events(tables.order_events(spark, tables_dir)).select(*columns)
    target = job_dir(spark, dataset_tag(tables_dir), "order_history")
    files.write_parquet(history.order_history(typed_orders(exported.unionByName(published))), target)
    return files.read_parquet(spark, target)


ORDER_HISTORY_SQL = f"""
WITH texts AS (
  SELECT order_id, customer_id, province, amount, status, order_date, updated_at FROM order_rows
  UNION ALL SELECT order_id, customer_id, province, amount, status, order_date, updated_at FROM ({DECODED}) d
), versions AS (
  SELECT {expr(ORDER_ID_EXPR, 'order_id')} AS order_id, nullif(customer_id, '') AS customer_id, nullif(province, '') AS province,
         {expr(AMOUNT_EXPR, 'amount')} AS amount, nullif({expr(STATUS_EXPR, 'status')}, '') AS status,
         nullif(order_date, '') AS order_date, {expr(WALL_CLOCK_EXPR, 'updated_at')} AS valid_from FROM texts
), timed AS (
  SELECT *, {{'c': customer_id, 'p': province, 'a': amount, 's': status, 'd': order_date}} AS content FROM versions
  WHERE order_id IS NOT NULL AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, valid_from ORDER BY customer_id ASC NULLS LAST, province ASC NULLS LAST,
    amount ASC NULLS LAST, status ASC NULLS LAST, order_date ASC NULLS LAST) = 1
), changed AS (
  SELECT * FROM timed QUALIFY lag(content) OVER (PARTITION BY order_id ORDER BY valid_from) IS DISTINCT FROM content
)
SELECT order_id, customer_id, province, amount, status, order_date, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to FROM changed
"""


def daily_status_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per province and status at the end of each day, to see where pending orders pile up."""
    return history.daily_backlog(flows.typed(spark, tables_dir))


DAILY_STATUS_BACKLOG_SQL = f"""
WITH versions AS ({TIMED_VERSIONS_SQL}),
periods AS (
  SELECT province, status, CAST(updated_at_ts AS DATE) AS first_day,
         CAST(lead(updated_at_ts) OVER (PARTITION BY order_id ORDER BY updated_at_ts) AS DATE) AS end_day FROM versions
), days AS (SELECT DISTINCT first_day AS day FROM periods)
SELECT day, province, status, count(*) AS orders FROM days JOIN periods ON first_day <= day AND (end_day IS NULL OR end_day > day)
GROUP BY day, province, status
"""


def customer_quality_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write sound customers, one row each, and quarantined ones with reasons; return both as written."""
    target = job_dir(spark, dataset_tag(tables_dir), "customers")
    tagged = customers.tag_customers(tables.customer_rows(spark, tables_dir))
    before = Observation("customers before writing")
    routed = tagged.withColumn(STATE, F.when(F.col("error_reason") == "", "valid").otherwise("quarantined"))
    files.write_routed(routed.observe(before, F.count(F.lit(1)).alias("rows")), target, STATE)
    written = files.read_partitioned(spark, target, TAGGED_CUSTOMER, [STATE])
    if written.count() != before.get["rows"]:
        raise RuntimeError(f"{target} doesn't hold the {before.get['rows']} customer rows written to it")
    return written.drop(STATE)


CUSTOMER_QUALITY_BATCH_SQL = f"""
WITH clean AS (
  SELECT customer_id, nullif(trim(customer_name, ' '), '') AS customer_name,
         CASE {expr(STATUS_EXPR, 'customer_type')} WHEN 'INDIVIDUAL' THEN 'Individual' WHEN 'BUSINESS' THEN 'Business'
              ELSE nullif(trim(customer_type, ' '), '') END AS customer_type FROM customer_rows
), merged AS (SELECT customer_id, customer_name, customer_type, count(*) AS copies FROM clean GROUP BY ALL)
SELECT *, concat_ws(',',
  CASE WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'MISSING_CUSTOMER_ID' END,
  CASE WHEN customer_name IS NULL THEN 'MISSING_NAME' END,
  CASE WHEN coalesce(customer_type NOT IN ('Individual', 'Business'), true) THEN 'INVALID_TYPE' END,
  CASE WHEN coalesce(trim(customer_id, ' '), '') <> '' AND count(*) OVER (PARTITION BY customer_id) > 1 THEN 'CONFLICTING_CUSTOMER' END
) AS error_reason FROM merged
"""


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each month's newcomers order again in later months."""
    return customers.retention(split_valid(flows.tagged_second(spark, tables_dir)))


CUSTOMER_RETENTION_SQL = f"""
WITH valid AS (SELECT customer_id, date_trunc('month', CAST(order_date AS DATE)) AS month FROM ({TAGGED_SECOND}) t WHERE error_reason = ''),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM valid GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month, date_diff('month', cohort_month, month) AS months_later, cohort_customers,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, count(DISTINCT customer_id) / cohort_customers AS retention
FROM valid JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_customers
"""


def suspicious_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders whose amount lies far outside their province's usual range."""
    found = outliers.outlying_amounts(split_valid(flows.tagged_second(spark, tables_dir)))
    return found.select("order_id", "customer_id", "province", "amount", "lower_quartile", "upper_quartile")


SUSPICIOUS_AMOUNTS_SQL = f"""
WITH valid AS (SELECT order_id, customer_id, province, amount FROM ({TAGGED_SECOND}) t WHERE error_reason = ''),
ranges AS (
  SELECT province, quantile_disc(amount, 0.25) AS lower_quartile, quantile_disc(amount, 0.75) AS upper_quartile
  FROM valid WHERE isfinite(amount) GROUP BY province
)
SELECT order_id, customer_id, v.province, amount, lower_quartile, upper_quartile
FROM valid v LEFT JOIN ranges r ON v.province IS NOT DISTINCT FROM r.province
WHERE NOT isfinite(amount) OR amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
   OR amount < lower_quartile - 3 * (upper_quartile - lower_quartile)
"""
