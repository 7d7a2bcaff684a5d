"""A temporary table bucketed by key, so that later aggregations and joins on that key avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, pmod, xxhash64

from sparecast.frames import run_concurrently, create_lookup_df, union_all
from sparecast.scratch import materialize, scratch_location

# Keep buckets small: a task may hold a dozen hash tables and sort buffers for its bucket at once.
_ROWS_PER_BUCKET = 500_000
_MAX_BUCKETS = 100_000
_SALTS_PER_BUCKET = 2
_SALT_COLUMN = "lane"


@dataclass(frozen=True)
class BucketedTable:
    """Rows split into `ordinary` keys, each in a single bucket, and `hot` (skewed) keys, if any, salted across buckets."""

    ordinary: DataFrame
    hot: DataFrame | None

    def per_key(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Materialize an aggregation that is computed independently for each key.

        Non-skewed keys are aggregated per bucket without a shuffle. Hot keys are processed concurrently with a
        regular Spark plan, which applies partial aggregations and limits in each task.
        """

        def materialize_aggregate(rows: DataFrame) -> DataFrame:
            return materialize(aggregate(rows))

        tasks = [
            partial(materialize_aggregate, rows)
            for rows in (self.ordinary, self.hot)
            if rows is not None
        ]
        return union_all(run_concurrently(self.ordinary.sparkSession, tasks))


@dataclass(frozen=True)
class Bucketing:
    """The bucket count for `key`, and the salt count (`lanes`) for each hot key that would overload its bucket."""

    key: str
    buckets: int
    lanes: Mapping[object, int]

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> Bucketing:
        """Derive bucket and salt counts from row counts, reading only the key column.

        A key is hot if it exceeds half a bucket, so there are at most twice as many hot keys as buckets.
        """
        keys_df = rows.select(key).dropna()
        row_count = keys_df.count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_buckets = min(
            max(parallelism, -(-row_count // _ROWS_PER_BUCKET)), _MAX_BUCKETS
        )
        rows_per_salt = -(-row_count // (num_buckets * _SALTS_PER_BUCKET))
        hot_key_counts = (
            keys_df.groupBy(key).count().where(col("count") > rows_per_salt).collect()
        )
        return cls(
            key,
            num_buckets,
            {value: -(-count // rows_per_salt) for value, count in hot_key_counts},
        )

    def deal(
        self,
        rows: DataFrame,
        spread_by: str,
        reduce: Callable[[DataFrame, str], DataFrame],
    ) -> DataFrame:
        """Repartition `rows` into one partition per bucket, salting hot keys with a hash of `spread_by`.

        `reduce` receives the repartitioned rows and the salt column name. It can aggregate without another shuffle
        if it groups by both the key and the salt column.
        """
        spark, key = rows.sparkSession, self.key
        salt_counts_df = create_lookup_df(
            spark,
            self.lanes.items(),
            f"{key} {rows.schema[key].dataType.simpleString()}, lanes int",
        )
        # Non-skewed keys get a null salt, which hashing skips, so partitions match buckets and each bucket is one file.
        salted_df = (
            rows.join(salt_counts_df, key, "left")
            .withColumn(_SALT_COLUMN, pmod(xxhash64(spread_by), "lanes"))
            .drop("lanes")
        )
        return reduce(
            salted_df.repartition(self.buckets, key, _SALT_COLUMN), _SALT_COLUMN
        )

    def store(
        self,
        rows: DataFrame,
        spread_by: str,
        reduce: Callable[[DataFrame, str], DataFrame] = lambda rows, salt_column: rows,
    ) -> BucketedTable:
        """Repartition the rows with `deal` and write them as a bucketed table in the shared scratch directory."""
        spark = rows.sparkSession
        key = self.key
        reduced_df = self.deal(rows, spread_by, reduce)

        # Spark reads bucketing metadata only from the catalog. The entry can be dropped once the table is resolved.
        table_name = f"sparecast_{uuid.uuid4().hex}"
        location = scratch_location(spark, "buckets")
        reduced_df.write.bucketBy(self.buckets, key).saveAsTable(
            table_name, format="parquet", path=location
        )
        try:
            non_skewed_df = (
                spark.table(table_name).where(isnull(_SALT_COLUMN)).drop(_SALT_COLUMN)
            )
        finally:
            spark.sql(f"DROP TABLE {table_name}")
        skewed_df = (
            spark.read.schema(reduced_df.schema)
            .parquet(location)
            .where(isnotnull(_SALT_COLUMN))
            .drop(_SALT_COLUMN)
        )
        return BucketedTable(non_skewed_df, skewed_df if self.lanes else None)
