"""Density-based clustering (DBSCAN; Ester, Kriegel, Sander and Xu, 1996) using exact distances over all features.

Identical items are deduplicated into one weighted point. Points are bucketed into grid cubes along their first three
principal components, with the radius as the edge length. Projection never increases a distance, so neighbours lie in
the same or adjacent cubes. Cubes are split into tiles of nearby points. Comparing two tiles emits one or two rows per
point, never one per pair of points.

In dense areas nearly all points are neighbours, so distances are computed only where they can still change the result:

1. A point with enough neighbours in its own tile is a core point. Only the rest are counted against all tiles in range.
2. Core points are connected within their tile. These local components are then merged using a few representative points
   from each.
3. Few regions remain. Their tiles are compared exhaustively with those of other regions, so that no edge is missed.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    sort_array,
    struct,
    xxhash64,
)

from sparecast.frames import broadcast_if_small
from sparecast.functions.distances import squared_distances, to_matrix
from sparecast.functions.sql import array_of, point
from sparecast.operators.projection import with_principal_components
from sparecast.operators.ranking import rank_globally, top_n_per_group
from sparecast.scratch import materialize, scratch_location

# Pickle the kernels by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOISE = -1

_TILE_POINTS = 1024
_SCOUTS_PER_PIECE = 16
# Cells per radius. Points are sorted by successively finer grids, so that those in a tile lie close together.
_GRID_RESOLUTIONS = (1, 2, 4, 8)
_UNLINKED = np.iinfo(np.int64).max


def with_density_clusters(
    items: DataFrame, features: Sequence[str], radius: float, min_items: int
) -> DataFrame:
    """Add `density_cluster` to stored or materialized items: their DBSCAN cluster, numbered by size, or `NOISE`.

    An item is a core point if at least `min_items` items, itself included, lie within `radius`. Core points within
    `radius` of each other form a cluster. Any other item joins the cluster of the nearest core point within `radius`.
    """
    grid = _SpatialGrid(features, radius)
    points = grid.points(items)
    non_core_points = _find_sparse_points(grid, points, min_items)
    core_points = points.join(non_core_points, "node", "left_anti")
    core_tiles = grid.tiles(core_points)

    regions = _find_dense_regions(grid, core_points, core_tiles)
    nearest_core = (
        grid.between(grid.tiles(non_core_points), core_tiles, _find_nearest_neighbours)
        .groupBy("node")
        .agg(expr("min_by(value, struct(distance, value)) AS anchor"))
    )
    border_points = nearest_core.join(
        regions.withColumnRenamed("node", "anchor"), "anchor"
    ).select("node", "region")
    members = _materialize_as_table(
        regions.unionByName(border_points).join(
            points.select("node", "point", "weight"), "node"
        )
    )
    ranked = rank_globally(
        members.groupBy("region").agg(F.sum("weight").alias("items")),
        [desc("items"), "region"],
    )
    cluster_ids = broadcast_if_small(
        ranked.selectExpr("region", "int(place - 1) AS density_cluster")
    )
    labelled_points = members.join(cluster_ids, "region").selectExpr(
        "point AS _point", "density_cluster"
    )
    labelled_items = items.join(
        labelled_points, point(features) == col("_point"), "left"
    )
    return labelled_items.drop("_point").fillna({"density_cluster": NOISE})


@dataclass(frozen=True)
class _SpatialGrid:
    """Partitions points into grid cubes and tiles, and compares tiles."""

    features: Sequence[str]
    radius: float

    @property
    def axes(self) -> int:
        return min(len(self.features), 3)

    def points(self, items: DataFrame) -> DataFrame:
        """Materialize each distinct `point` with its `cube`, a `node` id and its item count as `weight`."""
        cube = array(
            *[floor(col(f"pc{axis + 1}") / self.radius) for axis in range(self.axes)]
        )
        return _materialize_as_table(
            with_principal_components(items, self.features, self.axes)
            .groupBy(point(self.features).alias("point"), cube.alias("cube"))
            .agg(F.min(xxhash64("item_id")).alias("node"), count("*").alias("weight"))
        )

    def tiles(
        self, points: DataFrame, label: str = "node", by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize one row per `tile` with its `members` and their bounding box.

        Members are identified by the `label` column and share the same values in the `by` columns.
        """
        axes = range(len(self.features))
        cells = [
            floor(col("point")[axis] * (resolution / self.radius))
            for resolution in _GRID_RESOLUTIONS
            for axis in axes
        ]
        return _materialize_as_table(
            points.orderBy(*by, "cube", array(*cells), "node")
            .withColumn(
                "run", expr(f"monotonically_increasing_id() div {_TILE_POINTS}")
            )
            .groupBy(*by, "cube", "run")
            .agg(
                F.min("node").alias("tile"),
                sort_array(collect_list(struct(label, "weight", "point"))).alias(
                    "members"
                ),
                expr(array_of(f"min(point[{axis}])" for axis in axes)).alias("low"),
                expr(array_of(f"max(point[{axis}])" for axis in axes)).alias("high"),
            )
        )

    def within(self, tiles: DataFrame, kernel: Callable) -> DataFrame:
        """Apply `kernel` to the pairwise squared distances within each tile."""
        return _summarize_tile_pairs(
            tiles.selectExpr("members AS own", "members AS other"), self.radius, kernel
        )

    def between(
        self,
        tiles: DataFrame,
        other_tiles: DataFrame,
        kernel: Callable,
        condition: str = "true",
    ) -> DataFrame:
        """Apply `kernel` to tile pairs (`a`, `b`) that match `condition` and have bounding boxes within the radius.

        Tiles are paired without their members and then repartitioned by tile pair, so a skewed cube is spread across
        multiple tasks.
        """
        offsets = array_of(
            array_of(map(str, offset))
            for offset in product((-1, 0, 1), repeat=self.axes)
        )
        adjacent_cubes = f"explode(transform({offsets}, step -> zip_with(cube, step, (at, by) -> at + by)))"
        squared_box_distance = " + ".join(
            f"pow(greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0), 2)"
            for axis in range(len(self.features))
        )
        tile_pairs = (
            tiles.withColumn("cube", expr(adjacent_cubes))
            .alias("a")
            .join(other_tiles.alias("b"), "cube")
            .where(
                expr(condition)
                & (expr(squared_box_distance) <= self.radius**2 * (1 + 1e-6))
            )
            .selectExpr("a.tile AS own_tile", "b.tile AS other_tile")
            .repartition(
                tiles.sparkSession.sparkContext.defaultParallelism,
                "own_tile",
                "other_tile",
            )
            .join(tiles.selectExpr("tile AS own_tile", "members AS own"), "own_tile")
            .join(
                other_tiles.selectExpr("tile AS other_tile", "members AS other"),
                "other_tile",
            )
        )
        return _summarize_tile_pairs(
            tile_pairs.select("own", "other"), self.radius, kernel
        )


def _find_sparse_points(
    grid: _SpatialGrid, points: DataFrame, min_items: int
) -> DataFrame:
    tiles = grid.tiles(points)
    candidates = _materialize_as_table(
        grid.within(tiles, _sum_neighbour_weights).where(col("value") < min_items)
    )
    partial_counts = grid.between(
        grid.tiles(points.join(candidates, "node", "left_semi")),
        tiles,
        _sum_neighbour_weights,
    )
    neighbour_counts = partial_counts.groupBy("node").agg(
        F.sum("value").alias("nearby")
    )
    return _materialize_as_table(
        points.join(
            neighbour_counts.where(col("nearby") < min_items), "node", "left_semi"
        )
    )


def _find_dense_regions(
    grid: _SpatialGrid, core_points: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return each core `node` with its `region`, identified by the region's smallest node id."""
    core_points = _materialize_as_table(
        core_points.join(
            grid.within(tiles, _pieces).selectExpr("node", "value AS region"), "node"
        )
    )
    sample_tiles = grid.tiles(
        top_n_per_group(core_points, ["region"], ["node"], _SCOUTS_PER_PIECE), "region"
    )
    core_points = _merge_regions(
        core_points,
        grid.between(sample_tiles, sample_tiles, _find_local_edges, "a.tile >= b.tile"),
    )
    region_tiles = grid.tiles(core_points, "region", by=["region"])
    return _merge_regions(
        core_points,
        grid.between(
            region_tiles, region_tiles, _find_local_edges, "a.region > b.region"
        ),
    ).select("node", "region")


def _merge_regions(core_points: DataFrame, edges: DataFrame) -> DataFrame:
    return _remap_column(
        core_points,
        "region",
        _materialize_as_table(
            _find_connected_components(edges).selectExpr("node AS old", "region AS new")
        ),
    )


def _materialize_as_table(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    Unlike a checkpoint, a table gives the optimizer its true size; size estimates multiply with every join.
    """
    location = scratch_location(df.sparkSession, "density")
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _summarize_tile_pairs(
    tile_pairs: DataFrame, radius: float, kernel: Callable
) -> DataFrame:
    """Reduce each tile pair's squared distances to (node, value, distance) rows using `kernel`.

    Distances beyond `radius` are set to infinity first.
    """

    def summarize_batches(batches):
        for batch in batches:
            summaries = []
            for tile, other_tile in zip(batch["own"], batch["other"], strict=True):
                (nodes, _, matrix), (other_nodes, weights, other_matrix) = (
                    tile.values.flatten(),
                    other_tile.values.flatten(),
                )
                squared = squared_distances(to_matrix(matrix), to_matrix(other_matrix))
                squared[squared > radius**2 * (1 + 1e-9)] = np.inf
                summaries.append(
                    kernel(
                        squared,
                        nodes.to_numpy(),
                        other_nodes.to_numpy(),
                        weights.to_numpy(),
                    )
                )
            columns = zip(
                *(np.broadcast_arrays(*summary) for summary in summaries), strict=True
            )
            yield pa.record_batch(
                list(map(np.concatenate, columns)), names=["node", "value", "distance"]
            )

    return tile_pairs.mapInArrow(
        summarize_batches, "node long, value long, distance double"
    )


def _sum_neighbour_weights(squared, nodes, _other_nodes, weights):
    return nodes, np.isfinite(squared) @ weights, 0.0


def _find_nearest_neighbours(squared, nodes, other_nodes, _weights):
    has_neighbour = np.isfinite(squared).any(axis=1)
    return (
        nodes[has_neighbour],
        other_nodes[squared.argmin(axis=1)][has_neighbour],
        squared.min(axis=1)[has_neighbour],
    )


def _find_local_edges(squared, nodes, other_nodes, _weights):
    """Link each node of a tile pair to the smallest node in its local connected component, by label propagation."""
    adjacency = np.isfinite(squared)
    labels = nodes
    other_labels = other_nodes
    while True:
        other_labels = np.minimum(
            other_labels, np.where(adjacency, labels[:, None], _UNLINKED).min(axis=0)
        )
        new_labels = np.minimum(
            labels, np.where(adjacency, other_labels, _UNLINKED).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return (
                np.concatenate([nodes, other_nodes]),
                np.concatenate([labels, other_labels]),
                0.0,
            )
        labels = new_labels


def _pieces(squared, nodes, _other_nodes, weights):
    """Label each node of a single tile with the smallest node in its local connected component."""
    _, component_ids, distance = _find_local_edges(squared, nodes, nodes, weights)
    return nodes, component_ids[: len(nodes)], distance


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Set each node's `region` to the smallest node id in its connected component.

    Each iteration merges every region into its smallest-id neighbour.
    """
    edges = materialize(edges.selectExpr("node AS a", "value AS b").distinct())
    regions = edges.selectExpr("a AS node", "a AS region").distinct()
    while not (edges := edges.where("a <> b")).isEmpty():
        roots = _compress_paths(
            edges.groupBy(col("a").alias("old")).agg(F.min("b").alias("new"))
        )
        regions = materialize(_remap_column(regions, "region", roots))
        remapped_edges = _remap_column(_remap_column(edges, "a", roots), "b", roots)
        edges = materialize(
            remapped_edges.selectExpr(
                "greatest(a, b) AS a", "least(a, b) AS b"
            ).distinct()
        )
    return regions


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node maps to its root. Each iteration halves the path length."""
    while True:
        parents = materialize(parents)
        grandparents = _remap_column(
            parents.selectExpr("old AS start", "new AS target", "new AS beyond"),
            "beyond",
            parents,
        )
        if grandparents.where("beyond <> target").isEmpty():
            return parents
        parents = grandparents.selectExpr("start AS old", "beyond AS new")


def _remap_column(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = rows.join(mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")
