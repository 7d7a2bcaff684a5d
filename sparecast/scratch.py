"""Helpers for storing intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sparecast.errors import ConfigurationError


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="sparecast-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output that has no dedicated destination."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint to avoid recomputing it when it is reused."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
