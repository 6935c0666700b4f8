"""Customer dimension joins: existence checks, orphans and enrichment.

Keys compare byte for byte.  The existence check joins against the distinct
dimension keys instead of collecting them into an ``IN`` list, so the
dimension may be any size.  No side is forced into a broadcast: Spark's
adaptive planner broadcasts the key set only when its measured size is under
the broadcast threshold and otherwise shuffles both sides, splitting a
skewed order partition (a customer holding a large share of orders) across
several tasks.  Spark splits a partition only where both sides are shuffled for
the join itself, so no join here sits directly on another operator's
partitioning by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.functions.tiers import order_level

ENRICH_COLUMNS = [
    "customer_id",
    "order_id",
    "province",
    "amount",
    "status",
    "order_date",
    "updated_at",
    "updated_at_ts",
    "customer_name",
    "customer_type",
    "order_level",
]


def customer_keys(customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct non-NULL keys of the dimension."""
    return customers.select(F.col(key).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()


def flag_known_customers(df: DataFrame, customers: DataFrame, key: str = "customer_id", flag: str = "found") -> DataFrame:
    """Add a never-NULL boolean: does the dimension hold this row's key? Row count is unchanged.

    The join also compares the keys' hashes.  That changes no match, but the
    distinct keys are then shuffled anew for the join instead of keeping the
    partitioning of their aggregation, which lets Spark split a hot key.
    """
    keys = customer_keys(customers, key).withColumn("_dim_hit", F.lit(True))
    same_key = (df[key] == keys["_dim_key"]) & (F.xxhash64(df[key]) == F.xxhash64(keys["_dim_key"]))
    joined = df.join(keys, same_key, "left")
    return joined.withColumn(flag, F.coalesce(F.col("_dim_hit"), F.lit(False))).drop("_dim_key", "_dim_hit")


def customer_exists(orders: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per distinct order customer text (NULL included) with ``found``."""
    distinct_ids = orders.select(key).distinct()
    return flag_known_customers(distinct_ids, customers, key, "found")


def orphan_orders(latest: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Orders whose customer is NULL or absent from the dimension (left anti join).

    Repeated dimension rows don't change an anti join, so they need no ``distinct``.
    """
    keys = customers.select(F.col(key).alias("_dim_key"))
    return latest.join(keys, latest[key] == keys["_dim_key"], "left_anti").select("order_id", key)


def enrich_orders(orders: DataFrame, customers: DataFrame, key: str = "customer_id", how: str = "left") -> DataFrame:
    """Join orders to every dimension row with the same key and add the order level.

    Repeated or conflicting dimension rows repeat the order; NULL keys never
    match.  With ``how="inner"`` orders of unknown customers drop out, so orders
    whose customer is still unchecked need no separate existence check.
    """
    dim = customers.select(
        F.col(key).alias("_dim_key"),
        F.col("customer_name"),
        F.col("customer_type"),
    )
    joined = orders.join(dim, orders[key] == dim["_dim_key"], how).drop("_dim_key")
    return joined.withColumn("order_level", order_level("amount")).select(*ENRICH_COLUMNS)


def unmapped_count(enriched: DataFrame, column: str = "customer_name") -> DataFrame:
    """One row: how many enriched rows carry no customer name."""
    return enriched.agg(F.count_if(F.col(column).isNull()).alias("unmapped"))


def dimension_conflicts(customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Every distinct version of the keys held by differing dimension rows, with its row count.

    Exact repeats are counted first, so a key repeated millions of times costs
    one row per version afterwards.  NULL keys never join an order and are left out.
    """
    versions = (
        customers.filter(F.col(key).isNotNull())
        .groupBy(key, "customer_name", "customer_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    conflicting = versions.groupBy(key).agg(F.count(F.lit(1)).alias("_versions")).filter(F.col("_versions") > 1)
    return versions.join(conflicting, key, "left_semi")
