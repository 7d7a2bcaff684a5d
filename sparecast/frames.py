"""Small DataFrame utilities."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparecast.errors import ConfigurationError
from sparecast.functions.sql import point, explode_with_keys
from sparecast.scratch import materialize

Result = TypeVar("Result")

_BROADCAST_ROWS = 50_000
_MAX_LOGGED_ROWS = 20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_lookup_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a broadcast lookup table. Use for one row per feature, segment or partition, never per item."""
    return broadcast(create_local_df(spark, rows, schema))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising an error rather than truncating if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ConfigurationError(f"Expected at most {max_rows} {description}")
    return rows


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Eagerly evaluate a summary with narrow rows; broadcast it if small, otherwise checkpoint it for a shuffle join.

    Spark cannot estimate an aggregate's size, so it would first shuffle the large side on a low-cardinality key.
    """
    arrow_table = summary.limit(_BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > _BROADCAST_ROWS:
        return materialize(summary)
    return broadcast(summary.sparkSession.createDataFrame(arrow_table))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_by_item(items: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Left-join tables with at most one row per item. The shared join key lets all joins reuse one partitioning."""
    return reduce(lambda joined, df: joined.join(df, "item_id", "left"), dfs, items)


def join_with_skew(
    rows: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a per-key aggregate on a potentially skewed key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. The aggregate
    is already partitioned by the join key, so it is checkpointed to force that shuffle.
    """
    return rows.join(materialize(agg_df), key, how)


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into (feature, value) rows so that one aggregation can summarize them all."""
    return df.select(
        *keep, explode_with_keys(features, point(features)).alias("feature", "value")
    )


def log_findings(logger: logging.Logger, title: str, findings: DataFrame) -> None:
    """Log the first rows of `findings` as a warning, unless it is empty."""
    rows = findings.take(_MAX_LOGGED_ROWS + 1)
    if rows:
        suffix = " and more" if len(rows) > _MAX_LOGGED_ROWS else ""
        logger.warning(
            "%s: %s%s", title, [row.asDict() for row in rows[:_MAX_LOGGED_ROWS]], suffix
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
