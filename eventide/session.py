"""Session helpers shared by all jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

JOB_CONF = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def use_utc(spark: SparkSession) -> None:
    """Jobs read and write wall-clock times as UTC, and take the last of repeated JSON keys, whatever the cluster default."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, for checkpoints, sink tables and models.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when the session names none is a
    new folder in the warehouse, which is shared as well, registered instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared-{uuid.uuid4().hex[:12]}"
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")
