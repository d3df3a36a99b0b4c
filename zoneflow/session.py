"""Spark session settings and shared-folder lookup."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every zoneflow job relies on: UTC for event time, adaptive query
# execution for runtime re-planning (partition coalescing, skew-join split).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "zoneflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with zoneflow's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep streaming state write below it.  The
    folder is configured by whoever runs the cluster; zoneflow never invents
    a machine-local one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_shared_dir(spark: SparkSession, purpose: str) -> str:
    """A name below the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage before iterative work.

    With a shared checkpoint folder configured the rows are written there
    (reliable checkpoint: survives executor loss, and later jobs plan a plain
    scan).  Without one they are persisted in executor memory and disk.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        shared_dir(spark)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
