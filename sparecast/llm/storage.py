"""Materialize intermediate tables in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from sparecast.scratch import scratch_location

BROADCAST_ROWS = 500_000

_LOOKUP_FILES_PER_CORE = 2
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Most columns are hashes, which do not benefit from dictionary encoding, and some rows are megabytes in size.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "2",
}


def materialize_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table and read it back.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics; estimates compound with each join in a loop.
    """
    spark = df.sparkSession
    location = scratch_location(spark, "corpus")
    # Clean up shuffle files as soon as the query ends instead of waiting for JVM garbage collection.
    with session_setting(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.options(**PARQUET_OPTIONS).parquet(location, compression=compression)
    return spark.read.schema(df.schema).parquet(location)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for joining to larger tables.

    It is broadcast if it has at most `BROADCAST_ROWS` rows. Otherwise both join sides read directly from a shuffle,
    which lets adaptive query execution split skewed keys on the other side. The rows are cheap to compute and are read
    several times, so they are coalesced into a few files per core rather than one per shuffle partition.
    """
    table = materialize_table(
        df.coalesce(
            _LOOKUP_FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
    )
    return broadcast(table) if table.count() <= BROADCAST_ROWS else table


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for actions run inside the block, and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
