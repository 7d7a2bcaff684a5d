"""Union-find (connected components) over an edge list, using only DataFrame operations.

A forest is a (node, root) DataFrame with one row per non-root node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from sparecast.llm.storage import materialize_lookup, materialize_table


def union_find(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Merge the components of `a` and `b` for each edge, starting from `forest`. The smallest node becomes the root.

    Each iteration hooks every root to its smallest adjacent root and then compresses paths. A root only remains a root
    for two iterations if another is merged into it, so the iteration count is logarithmic. Hooking uses a partially
    aggregated minimum, so neither a component nor a node's edges are ever collected into a single partition.
    """
    while (
        edges := materialize_table(_get_cross_component_edges(edges, forest))
    ).count():
        merged = _compress_paths(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        forest = (
            merged
            if forest is None
            else materialize_lookup(
                find_roots(forest, merged, "root", "root").unionByName(merged)
            )
        )
    return (
        materialize_lookup(edges.selectExpr("a AS node", "b AS root"))
        if forest is None
        else forest
    )


def find_roots(
    df: DataFrame, forest: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Look up the root of each node in `node_col` and store it in `root_col`."""
    joined = df.join(
        forest.selectExpr("node AS _node", "root AS _root"),
        col(node_col) == col("_node"),
        "left",
    )
    return joined.withColumn(root_col, coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def _get_cross_component_edges(edges: DataFrame, forest: DataFrame | None) -> DataFrame:
    """Return the edges between different components, directed from the larger root to the smaller."""
    if forest is not None:
        edges = find_roots(find_roots(edges, forest, "a", "a"), forest, "b", "b")
    return edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent (pointer jumping) until all nodes point to a root."""
    while True:
        parents = materialize_lookup(parents)
        grandparents = find_roots(parents, parents, "root", "grandparent")
        if not grandparents.where("grandparent <> root").count():
            return parents
        parents = grandparents.selectExpr("node", "grandparent AS root")
