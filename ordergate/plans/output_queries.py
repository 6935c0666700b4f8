"""Queries that write datasets and read them back: round trips, partition layout, CSV export,
reconciliation, save modes and batch appends.

Targets live under the session's shared checkpoint folder (see
:mod:`ordergate.session`), one folder per input dataset and query, and are
replaced on every run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergate import schemas
from ordergate.operators import layout, reconcile, reports
from ordergate.operators.setops import symmetric_difference
from ordergate.plans import flows
from ordergate.plans.sql_common import ENRICHED, REPORT_METRICS, TAGGED_SECOND, VALID_FIRST
from ordergate.session import dataset_tag, job_dir
from ordergate.sinks import files
from ordergate.sources import tables

PROVINCE = ["province"]
# The most frequent province of the order export; the default of the partition read.
DEFAULT_PROVINCE = "Bắc Lạc"

QUARANTINE_SCHEMA = T.StructType(
    [f for f in schemas.TYPED_ORDER.fields]
    + [
        T.StructField("updated_at_ts", T.TimestampNTZType(), True),
        T.StructField("error_reason", T.StringType(), True),
    ]
)


def _target(spark: SparkSession, tables_dir: str, name: str) -> str:
    return job_dir(spark, dataset_tag(tables_dir), name)


# --- enriched orders: plain and partitioned round trips ------------------------------------


def write_enriched(spark: SparkSession, tables_dir: str, query: str) -> str:
    """Write the enriched valid orders as Parquet into the folder of ``query``; return the path."""
    path = _target(spark, tables_dir, f"{query}/enriched_orders")
    files.write_parquet(flows.enriched(spark, tables_dir), path)
    return path


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched valid orders as Parquet (replacing the target) and read them back."""
    return files.read_parquet(spark, write_enriched(spark, tables_dir, "parquet_roundtrip"), schemas.ENRICHED_ORDER)


PARQUET_ROUNDTRIP_SQL = ENRICHED


def write_enriched_partitioned(spark: SparkSession, tables_dir: str, query: str) -> str:
    """Write the enriched valid orders by province into the folder of ``query``; return the path."""
    path = _target(spark, tables_dir, f"{query}/enriched_orders_by_province")
    files.write_partitioned(flows.enriched(spark, tables_dir), path, PROVINCE)
    return path


def read_enriched_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return files.read_partitioned(spark, path, schemas.ENRICHED_ORDER, PROVINCE)


def partitioned_write_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched orders one directory per province and read them back whole."""
    return read_enriched_partitioned(spark, write_enriched_partitioned(spark, tables_dir, "partitioned_write_readback"))


PARTITIONED_ENRICHED_SQL = f"""
SELECT customer_id, order_id, amount, status, order_date, updated_at, updated_at_ts, customer_name, customer_type,
       order_level, nullif(province, '') AS province
FROM ({ENRICHED}) e
"""

PARTITIONED_WRITE_READBACK_SQL = PARTITIONED_ENRICHED_SQL


def layout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files and rows per partition directory of the province-partitioned enriched orders."""
    dataset = read_enriched_partitioned(spark, write_enriched_partitioned(spark, tables_dir, "layout_audit"))
    return layout.layout_audit(dataset, PROVINCE)


def partitioned_province_read(spark: SparkSession, tables_dir: str, province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Rows of one province, read from its partition directory only (a partition filter on the scan)."""
    path = write_enriched_partitioned(spark, tables_dir, "partitioned_province_read")
    return read_enriched_partitioned(spark, path).filter(F.col("province") == F.lit(province))


PARTITIONED_PROVINCE_READ_SQL = f"SELECT * FROM ({PARTITIONED_ENRICHED_SQL}) p WHERE province = '{DEFAULT_PROVINCE}'"


def partitioned_count_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per province recovered from the partition directories."""
    path = write_enriched_partitioned(spark, tables_dir, "partitioned_count_by_province")
    return reports.count_by(read_enriched_partitioned(spark, path), PROVINCE)


PARTITIONED_COUNT_BY_PROVINCE_SQL = (
    f"SELECT province, count(*) AS count FROM ({PARTITIONED_ENRICHED_SQL}) p GROUP BY province"
)


# --- quarantine and report exports -----------------------------------------------------------


def quarantine_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected latest orders with their reasons and read them back."""
    path = _target(spark, tables_dir, "quarantine_write/quarantine_orders")
    files.write_parquet(flows.invalid_second(spark, tables_dir), path)
    return files.read_parquet(spark, path, QUARANTINE_SCHEMA)


QUARANTINE_WRITE_SQL = f"SELECT * FROM ({TAGGED_SECOND}) t WHERE error_reason <> ''"


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the province report as one headed CSV file and read it back under its schema."""
    path = _target(spark, tables_dir, "report_csv_export/province_report_csv")
    files.write_csv_report(reports.province_report(flows.enriched(spark, tables_dir)), path)
    return reports.sorted_by(files.read_csv_report(spark, path, schemas.PROVINCE_REPORT), PROVINCE)


REPORT_CSV_EXPORT_SQL = f"""
SELECT province, {REPORT_METRICS} FROM ({ENRICHED}) e GROUP BY province ORDER BY province NULLS FIRST
"""


# --- reconciliation of the enriched round trip --------------------------------------------------


def enriched_figures(spark: SparkSession, tables_dir: str, query: str) -> DataFrame:
    """Row count and exact total of the enriched orders, as gathered by writing them and as read back."""
    path = _target(spark, tables_dir, f"{query}/enriched_orders")
    observed, before = reconcile.observe_figures(flows.enriched(spark, tables_dir))
    files.write_parquet(observed, path)
    return reconcile.figures_from(spark, before, files.read_parquet(spark, path, schemas.ENRICHED_ORDER))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the enriched orders before writing against the read-back copy."""
    return reconcile.counts_check(enriched_figures(spark, tables_dir, "reconcile_counts"))


RECONCILE_COUNTS_SQL = f"""
SELECT count(*) AS before, count(*) AS after, true AS match FROM ({ENRICHED}) e
"""


def reconcile_total_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total amount before writing against the read-back copy, within one millionth."""
    return reconcile.totals_check(enriched_figures(spark, tables_dir, "reconcile_total_amount"))


def reconcile_province_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-province amount sums of the first rule set's valid orders before and after a Parquet
    round trip; every differing row, none when the copy is faithful."""
    before = flows.valid_first(spark, tables_dir)
    path = _target(spark, tables_dir, "reconcile_province_sums/valid_orders")
    files.write_parquet(before, path)
    after = files.read_parquet(spark, path, schemas.ORDER)
    return reconcile.compare_group_sums(before, after, PROVINCE)


RECONCILE_PROVINCE_SUMS_SQL = "SELECT NULL::VARCHAR AS side, NULL::VARCHAR AS province, NULL::DOUBLE AS total_amount WHERE false"


def reconcile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-by-column schema comparison of the enriched orders and their read-back copy."""
    path = write_enriched(spark, tables_dir, "reconcile_schema")
    after = files.read_parquet(spark, path)
    return reconcile.compare_schemas(spark, flows.enriched(spark, tables_dir).schema, after.schema)


RECONCILE_SCHEMA_SQL = """
SELECT * FROM (VALUES
  ('customer_id', 'string', 'string', true), ('order_id', 'bigint', 'bigint', true),
  ('province', 'string', 'string', true), ('amount', 'double', 'double', true),
  ('status', 'string', 'string', true), ('order_date', 'string', 'string', true),
  ('updated_at', 'string', 'string', true), ('updated_at_ts', 'timestamp_ntz', 'timestamp_ntz', true),
  ('customer_name', 'string', 'string', true), ('customer_type', 'string', 'string', true),
  ('order_level', 'string', 'string', true)
) t(column_name, type_before, type_after, match)
"""


# --- save modes and batch appends -------------------------------------------------------------


def save_mode_cycle_job(spark: SparkSession, valid: DataFrame, extra: DataFrame, target: str) -> DataFrame:
    """Overwrite, append, overwrite again; the target's row count read back after each write."""
    counts = []
    files.write_parquet(valid, target)
    counts.append(("overwrite_1", files.read_parquet(spark, target).count()))
    files.append_parquet(spark, extra, target)
    counts.append(("append", files.read_parquet(spark, target).count()))
    files.write_parquet(valid, target)
    counts.append(("overwrite_2", files.read_parquet(spark, target).count()))
    return spark.createDataFrame(counts, "step string, row_count long")


def new_order_rows(appends: DataFrame) -> DataFrame:
    """The six order columns of the append batches, typed like the valid orders."""
    return appends.select(*schemas.ORDER_COLUMNS)


def save_mode_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace, add and replace again the valid orders dataset, counting after each write."""
    target = _target(spark, tables_dir, "save_mode_cycle/valid_orders")
    valid = flows.valid_first(spark, tables_dir)
    extra = new_order_rows(tables.order_appends(spark, tables_dir))
    return save_mode_cycle_job(spark, valid, extra, target)


SAVE_MODE_CYCLE_SQL = f"""
WITH n AS (SELECT count(*) AS c FROM ({VALID_FIRST}) v), m AS (SELECT count(*) AS c FROM order_appends)
SELECT 'overwrite_1' AS step, n.c AS row_count FROM n
UNION ALL SELECT 'append', n.c + m.c FROM n, m
UNION ALL SELECT 'overwrite_2', n.c FROM n
"""

LOAD_COLUMN = "load_id"
BASE_LOAD = "base"


@dataclass(frozen=True)
class AppendTarget:
    """A dataset fed by numbered batches; each batch is one load (one partition directory)."""

    path: str


def batch_load_id(number: int) -> str:
    return f"batch_{number}"


def reset_append_target(spark: SparkSession, base: DataFrame, target: AppendTarget) -> None:
    """Replace the whole target with ``base`` as its first load."""
    files.write_load(spark, base, target.path, LOAD_COLUMN, BASE_LOAD, replace_all=True)


def append_batches(spark: SparkSession, batches: DataFrame, target: AppendTarget, batch_col: str = "batch_no") -> DataFrame:
    """Append each batch, in batch order, after a schema check; return the target read back.

    Each batch is written as its own load with dynamic partition overwrite, so
    a restarted or repeated run rewrites a finished batch in place instead of
    appending it twice.  Rows are never deduplicated against earlier loads.
    Only the list of batch numbers reaches the driver.
    """
    numbers = [r[0] for r in batches.select(batch_col).distinct().orderBy(batch_col).collect()]
    for number in numbers:
        rows = new_order_rows(batches.filter(F.col(batch_col) == number))
        files.write_load(spark, rows, target.path, LOAD_COLUMN, batch_load_id(number))
    return files.read_loads(spark, target.path, schemas.ORDER, LOAD_COLUMN)


def append_target(spark: SparkSession, tables_dir: str, query: str = "append_orders_batch") -> AppendTarget:
    return AppendTarget(path=_target(spark, tables_dir, f"{query}/orders"))


def append_orders_batch(spark: SparkSession, tables_dir: str, query: str = "append_orders_batch") -> DataFrame:
    """Start the target from the valid orders, append every batch once, and read the target back."""
    target = append_target(spark, tables_dir, query)
    reset_append_target(spark, flows.valid_first(spark, tables_dir), target)
    return append_batches(spark, tables.order_appends(spark, tables_dir), target)


APPEND_ORDERS_BATCH_SQL = f"""
SELECT * FROM ({VALID_FIRST}) v
UNION ALL SELECT order_id, customer_id, province, amount, status, order_date FROM order_appends
"""


def symmetric_difference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows present on only one side between the valid orders and the appended target."""
    appended = append_orders_batch(spark, tables_dir, "symmetric_difference_check")
    return symmetric_difference(flows.valid_first(spark, tables_dir), appended)


SYMMETRIC_DIFFERENCE_CHECK_SQL = """
SELECT 'right' AS side, order_id, customer_id, province, amount, status, order_date FROM order_appends
"""


RECONCILE_TOTAL_AMOUNT_SQL = f"""
SELECT sum(amount) AS total_before, sum(amount) AS total_after, true AS match FROM ({ENRICHED}) e
"""
