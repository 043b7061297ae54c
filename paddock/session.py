"""Spark session defaults and the working folder for stored tables."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting and partition coalescing toward ~128 MB shuffle partitions, and
# dynamic partition pruning for the upserts.  The number of shuffle
# partitions itself is left to the cluster; adaptive execution coalesces
# small ones and splits skewed ones at run time.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}

_local_roots: dict[str, str] = {}


def local_session(app: str = "paddock", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="paddock-warehouse-"))
    )
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, staged intermediates and stream checkpoints of a run live
    below it.  When the setting is absent in a local run, a private temporary
    folder is used for this application instead; on a cluster a machine-local
    folder would not be shared, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="paddock-")
        spark.sparkContext.setCheckpointDir(f"{_local_roots[app]}/rdd")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", _local_roots[app])
    return _local_roots[app]


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/paddock/{app}/{label}-{uuid.uuid4().hex[:10]}"
