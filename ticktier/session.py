"""Session settings and shared storage locations.

All time bucketing in this package is defined in UTC, so every job pins the
session time zone.  Jobs that persist tables write below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never below a machine-local temp
folder, so that lost executors can always find their inputs again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (UTC clock, AQE, micro timestamps)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) comes first; a
    session without one falls back to its table warehouse, which is also a
    location every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/ticktier/{label}-{uuid.uuid4().hex[:12]}"
