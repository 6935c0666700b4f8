"""ordergate: data-quality ETL and reporting for order data on Apache Spark.

The library types raw order exports, validates them against composable rules,
quarantines failures with their reasons, keeps the latest version of each
order, enriches orders from a customer dimension, reports by province, writes
partitioned output and reconciles what was written.  The same rules run in
batch and over Structured Streaming.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters down, prune columns and keep the work
inside whole-stage code generation.
"""

__version__ = "0.1.0"
