"""SparkSession setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    _FORCE_SKEW_JOIN_KEY: "true",
    # Prefer a shuffled hash join over a sort-merge join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Time series processing is CPU-intensive for its data size, so keep partitions small to preserve parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A planning cycle generates several hundred classes; the default cache size of 100 would force many to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes building a wide plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines the cluster."""
    builder = SparkSession.builder.appName("sparecast").config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an externally created session, unless the option is already set."""
    spark.conf.set(_FORCE_SKEW_JOIN_KEY, spark.conf.get(_FORCE_SKEW_JOIN_KEY, "true"))
