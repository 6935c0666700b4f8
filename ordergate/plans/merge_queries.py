"""Loading batches of new and corrected orders into the validated orders.

The orders live in one dataset with a directory for the valid ones and one for the quarantine.
A batch row is the newest version of its order and replaces it as a whole, so a sound correction
takes an order out of quarantine, and a faulty one puts it there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergate import schemas
from ordergate.functions.parse import normalize_status
from ordergate.operators.dedup import latest_per_key
from ordergate.operators.validation import tag_second_set
from ordergate.plans import flows
from ordergate.plans.sql_common import AMOUNT_OK_EXPR, CUSTOMER_FOUND, DATE_OK_EXPR, LATEST, STATUS_EXPR, expr
from ordergate.session import dataset_tag, job_dir
from ordergate.sinks.loads import NumberedLoads
from ordergate.sources import tables

KEY = ["order_id"]
STATE = "state"
JUDGED = [*schemas.ORDER_COLUMNS, "error_reason"]
MERGED = T.StructType([*schemas.ORDER.fields, T.StructField("error_reason", T.StringType()), T.StructField(STATE, T.StringType())])


def merged_orders(path: str) -> NumberedLoads:
    """The dataset at ``path``: directories ``state=valid`` and ``state=quarantined``."""
    return NumberedLoads(path, MERGED, (STATE,))


def _judged(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The orders with their failed rules, and the directory that they belong to."""
    tagged = tag_second_set(orders, customers).select(*JUDGED)
    return tagged.withColumn(STATE, F.when(F.col("error_reason") == "", "valid").otherwise("quarantined"))


def start_merging(latest: DataFrame, customers: DataFrame, target: NumberedLoads) -> None:
    """Begin the dataset with the latest versions of an export, one row per order id."""
    target.rewrite(_judged(latest, customers), 0)


def load_batch(batch: DataFrame, number: int, customers: DataFrame, target: NumberedLoads) -> None:
    """Store a batch of orders, numbered from 1.  Storing it again puts it in its own place.

    Only the batch is read and judged, not the orders that it changes.  Should it name an order
    twice, the row that deduplication would keep of two equally new ones counts.
    """
    if number < 1:
        raise ValueError(f"batches are numbered from 1, not {number}")
    rows = batch.select(*schemas.ORDER_COLUMNS).withColumn("status", normalize_status("status"))
    ties = [c for c in schemas.ORDER_COLUMNS if c not in KEY]
    target.write(_judged(latest_per_key(rows.withColumn("_same", F.lit(0)), version_col="_same", tie_breakers=ties), customers), number)


def load_batches(spark: SparkSession, batches: DataFrame, customers: DataFrame, target: NumberedLoads, batch_col: str = "batch_no") -> DataFrame:
    """Load all batches that aren't merged yet, in order, and publish the merged orders.

    Readers see the earlier state until the new one is complete, so a run that stops halfway can
    be repeated.  A merged batch is never loaded again; a correction needs a new number.  Only
    the batch numbers reach the driver.  Returns valid and quarantined orders as written.
    """
    merged = target.last_whole(spark)
    numbers = [r[0] for r in batches.select(batch_col).where(F.col(batch_col) > merged).distinct().orderBy(batch_col).collect()]
    for number in numbers:
        load_batch(batches.where(F.col(batch_col) == number), number, customers, target)
    if numbers:
        target.rewrite(target.current(spark, KEY), numbers[-1])
    return target.read(spark).select(*JUDGED)


def merge_order_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every batch of appended orders into the latest versions of the export."""
    customers = tables.customer_rows(spark, tables_dir)
    target = merged_orders(job_dir(spark, dataset_tag(tables_dir), "merge_order_batches", uuid.uuid4().hex))
    start_merging(flows.latest(spark, tables_dir), customers, target)
    return load_batches(spark, tables.order_appends(spark, tables_dir), customers, target)


MERGE_ORDER_BATCHES_SQL = f"""
WITH versions AS (
  SELECT order_id, customer_id, province, amount, status, order_date, 0 AS batch_no FROM ({LATEST}) l
  UNION ALL
  SELECT order_id, customer_id, province, amount, {expr(STATUS_EXPR, 'status')}, order_date, batch_no FROM order_appends
), newest AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC) = 1
)
SELECT order_id, customer_id, province, amount, status, order_date,
       concat_ws(',',
         CASE WHEN NOT {expr(AMOUNT_OK_EXPR, 'amount')} THEN 'INVALID_AMOUNT' END,
         CASE WHEN NOT {expr(DATE_OK_EXPR, 'order_date')} THEN 'INVALID_DATE' END,
         CASE WHEN NOT {expr(CUSTOMER_FOUND, 'n.customer_id')} THEN 'CUSTOMER_NOT_FOUND' END) AS error_reason
FROM newest n
"""
