"""Default settings and shared setup for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from sparecast.config import Settings
from sparecast.periods import Calendar
from sparecast.plans import Planning
from sparecast.scratch import scratch_location
from sparecast.session import enable_skew_join_optimization
from sparecast.sources.erp import ErpSource
from sparecast.sources.snapshots import SnapshotStore

DEFAULT_SETTINGS = Settings(
    Calendar(run_date=date(2026, 7, 18), history_start=date(2024, 1, 1))
)


def create_planning(spark: SparkSession, data_dir: str, settings: Settings) -> Planning:
    enable_skew_join_optimization(spark)
    return Planning(ErpSource(spark, data_dir), settings)


def create_scratch_store(spark: SparkSession) -> SnapshotStore:
    """Create an empty store in the shared scratch directory, for queries that run a job and return its output."""
    return SnapshotStore(spark, scratch_location(spark, "output"))
