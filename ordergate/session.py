"""Session-level settings: where jobs write, and recommended Spark options.

Jobs write their outputs, streaming checkpoints and lineage-cutting tables
under the shared folder the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the running session; only a local-mode session that
lacks it gets a fresh scratch folder, so nothing ever lands on one machine's
disk in a cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Options that matter at scale; the session builder of a deployment should set them.
RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones,
    # and switch join strategies on measured (not estimated) sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition columns of written datasets are text, never inferred numbers.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Wall-clock values are written without a zone; render instants in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state off the JVM heap, checkpointed as a changelog of the keys a
    # micro-batch touched instead of full snapshots.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, as a URI or path.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    When neither is set, a local-mode session gets its own scratch folder; a
    cluster session must be configured and raises instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR} is not set; point it at shared storage reachable from every executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordergate-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the session's shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "ordergate", *[p.strip("/") for p in parts]])


def dataset_tag(tables_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never collide."""
    norm = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    base = os.path.basename(norm.rstrip("/")) or "tables"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"
