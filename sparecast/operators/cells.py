"""Bounded-size summaries of arbitrarily large point sets.

A few points per group are sampled as anchors, and every point is then aggregated into the cell of its nearest
anchor. All points contribute, but the summary size depends on the number of anchors rather than the data volume.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, xxhash64

from sparecast.functions.distances import CellSummary, nearest_cell
from sparecast.functions.sql import array_of
from sparecast.operators.ranking import top_n_per_group


def mean_point(dimensions: int) -> Column:
    """Return an aggregate expression for the element-wise mean of the `point` arrays."""
    return expr(array_of(f"avg(point[{axis}])" for axis in range(dimensions)))


def sample_anchors(points: DataFrame, num_anchors: int, seed: int) -> np.ndarray:
    """Sample `num_anchors` distinct points from (item_id, point) rows, or return all of them if there are fewer."""
    return np.array(
        [
            row.point
            for row in _with_sampling_key(points, seed).orderBy("lot").take(num_anchors)
        ]
    )


def sample_group_anchors(
    points: DataFrame, num_anchors: int, seed: int
) -> list[np.ndarray]:
    """Sample up to `num_anchors` distinct points within each `group`. Groups are numbered from 0."""
    sampled = top_n_per_group(
        _with_sampling_key(points, seed, "group"), ["group"], ["lot"], num_anchors
    )
    groups = _collect_by_group(sampled.select("group", "place", "point"))
    return [np.array([row.point for row in rows]) for rows in groups]


def _with_sampling_key(points: DataFrame, seed: int, *group_columns: str) -> DataFrame:
    """Deduplicate points and add the sampling key `lot`.

    The key is a hash of `item_id`, so the sample is unaffected by partitioning or floating-point noise.
    """
    return points.groupBy(*group_columns, "point").agg(
        F.min(xxhash64("item_id", lit(seed))).alias("lot")
    )


def aggregate_cells(points: DataFrame, anchors: list[np.ndarray]) -> list[CellSummary]:
    """Assign each (group, point) row to its group's nearest anchor and aggregate the resulting cells."""
    dimensions = anchors[0].shape[1]
    cells = (
        points.withColumn("cell", nearest_cell("point", "group", anchors))
        .groupBy("group", "cell")
        .agg(
            mean_point(dimensions).alias("means"),
            count("*").alias("sizes"),
            expr(
                " + ".join(f"var_pop(point[{axis}])" for axis in range(dimensions))
            ).alias("scatter"),
        )
    )
    return [
        CellSummary(
            *(
                np.array([row[field] for row in rows], dtype=float)
                for field in CellSummary._fields
            )
        )
        for rows in _collect_by_group(cells)
    ]


def _collect_by_group(summary: DataFrame) -> list[list]:
    rows_by_group: dict[int, list] = {}
    for row in sorted(summary.collect()):
        rows_by_group.setdefault(row.group, []).append(row)
    return list(rows_by_group.values())
