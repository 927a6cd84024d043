"""Session construction and shared-storage locations.

Library code never creates a session on its own; command-line entry points
and tests call :func:`build_session`.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job of this package relies on.  AQE re-plans joins from
# runtime sizes (broadcasting only sides measured below the threshold, with
# sort-merge join as the fallback) and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove this application's reliable checkpoint files once nothing
    # references them any more (they are otherwise kept for good).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tally",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with this package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and streaming progress.

    This is the cluster's ``spark.checkpoint.dir`` when it is set, else the
    SQL warehouse folder.  On a cluster, a warehouse in a local folder is
    refused: the executors could not reach it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input location.

    Reruns over the same input reuse (and replace) the same folder, so a
    rerun after a stop leaves the same tables as a clean run.
    """
    location = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/tally/{job}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set a checkpoint folder on the context if none is set, and return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/tally/_lineage")
    return spark.sparkContext.getCheckpointDir()
