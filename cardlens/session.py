"""Spark session settings for running the jobs.

On a cluster the session comes from the platform; :func:`configure` only sets
what is unset there. :func:`local_session` builds a local session for tests and
trials.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on, leaving values the cluster set alone."""
    for k, v in SCALE_SETTINGS.items():
        if spark.conf.get(k, None) in (None, ""):
            spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and default outputs that every executor can reach.

    It lies in ``spark.checkpoint.dir``. Where that is unset, a local session gets a
    fresh temporary folder; on a cluster a machine-local folder would lose data, so
    the job stops instead.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        shared = context.getConf().get("spark.checkpoint.dir")
        if not shared:
            if context.master.split("[")[0] != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            shared = tempfile.mkdtemp(prefix="cardlens-ckpt-")
        context.setCheckpointDir(shared)
    return context.getCheckpointDir()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cardlens") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("CARDLENS_DRIVER_MEMORY", "8g"))
    )
    for k, v in SCALE_SETTINGS.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
