"""Ranking operators that avoid moving a whole table, or a whole skewed group, into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from sparecast.frames import broadcast_if_small, create_lookup_df
from sparecast.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their rank in `place`.

    Spark also applies this limit within each input partition, so few rows of a skewed group are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= n)


def rank_globally(
    df: DataFrame, order_by: SortOrder, running_sum: str | None = None
) -> DataFrame:
    """Add a 1-based row number as `place`. `order_by` must end in a unique key unless tied rows are identical.

    If `running_sum` names a column, also add its `running_total` and `grand_total`, treating null as 0.
    Integral types are summed as bigint, and all other types as double.

    Rows are sorted into equally sized range partitions and checkpointed to fix the partition boundaries. Per-partition
    totals then give each partition's offset. Only a running sum needs a second shuffle, for a window per partition.
    """
    amount = coalesce(running_sum, lit(0)) if running_sum else lit(0)
    sum_type = (
        "bigint"
        if isinstance(df.select(amount).schema[0].dataType, IntegralType)
        else "double"
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            position_cols | {"_amount": amount.cast(sum_type)}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range")
        .agg(F.min("_row"), count("*"), F.sum("_amount"))
        .collect()
    )
    offsets, rows_before, grand_total = [], 0, 0
    for partition_id, first_row_id, row_count, partition_total in partition_stats:
        offsets.append((partition_id, rows_before + 1 - first_row_id, grand_total))
        rows_before = rows_before + row_count
        grand_total = grand_total + partition_total

    new_cols = {"place": expr("_row + _shift")}
    if running_sum:
        running_window = (
            Window.partitionBy("_range")
            .orderBy("_row")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        new_cols["running_total"] = col("_before") + F.sum("_amount").over(
            running_window
        )
        new_cols["grand_total"] = lit(grand_total).cast(sum_type)
    offsets_df = create_lookup_df(
        df.sparkSession, offsets, f"_range int, _shift bigint, _before {sum_type}"
    )
    return (
        sorted_df.join(offsets_df, "_range")
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def rank_within_group(df: DataFrame, group_col: str, order_by: SortOrder) -> DataFrame:
    """Add a 1-based row number within each group as `place`. Scales even with a few very large groups."""
    ranked_df = rank_globally(df, [group_col, *order_by])
    offsets_df = ranked_df.groupBy(col(group_col).alias("_group")).agg(
        F.min("place").alias("_first_place")
    )
    return (
        ranked_df.join(
            broadcast_if_small(offsets_df), col(group_col).eqNullSafe(col("_group"))
        )
        .withColumn("place", expr("place - _first_place + 1"))
        .drop(*offsets_df.columns)
    )
