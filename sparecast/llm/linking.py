"""Cluster similar sets from their LSH buckets using only DataFrame operations.

Produces the same clusters as verifying all pairs in every bucket, without enumerating those pairs:

1. Verify each bucket member against one representative (`hub`). This resolves buckets of size two and merges most of
   a near-duplicate group at a cost linear in its size.
2. If a bucket still contains multiple clusters, only nodes outside its largest cluster (flagged `stray`) can add an
   edge. Join them to the other members in tiles of bounded size, where a bitmap filter prunes nearly all pairs
   (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
3. One edge is enough to merge two clusters, so verify their candidate pair with the smallest bitmap distance first,
   and verify the rest only if it fails.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    size,
    when,
)

from sparecast.errors import ConfigurationError
from sparecast.llm.storage import materialize_lookup, materialize_table
from sparecast.llm.union_find import find_roots, union_find

TILE_ROWS = 1024

_ITEMS_PER_BITMAP_WORD = 32
_NARROW_WORDS = 32
_ROUNDING_TOLERANCE = 1e-12


def cluster_by_similarity(
    buckets: DataFrame,
    contents_fn: Callable[[DataFrame], DataFrame],
    items_fn: Callable[[Column], Column],
    threshold: float,
    similarity_fn: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Cluster nodes that share a bucket and have Jaccard similarity >= `threshold`; return the union-find forest.

    `buckets` contains distinct (node, bucket) rows, both of type long. `contents_fn` maps a DataFrame of nodes to one
    (node, content) row per node, and `items_fn` maps content to its set, as an array of 64-bit hashes.
    `similarity_fn` is an optional faster way to compute set similarity directly from two content columns.
    """
    if not 0 < threshold <= 1:
        raise ConfigurationError(
            "The similarity threshold must be above 0 and at most 1"
        )
    threshold -= _ROUNDING_TOLERANCE
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("members")
    )
    # Rebalance to force a shuffle; otherwise the lookup's small file count would limit the aggregation's parallelism.
    members = materialize_table(
        buckets.join(
            materialize_lookup(bucket_stats.where("members > 1").hint("rebalance")),
            "bucket",
        )
    )
    contents = materialize_table(
        contents_fn(materialize_lookup(members.select("node").distinct()))
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        scored_pairs = _with_similarity(
            pairs, contents, items_fn, similarity_fn, threshold
        )
        return materialize_table(scored_pairs).where(col("similarity") >= threshold)

    forest = union_find(
        verify_pairs(
            members.where("node <> hub").selectExpr("node AS a", "hub AS b").distinct()
        )
    )
    memberships = materialize_table(
        _unresolved_memberships(find_roots(members.where("members > 2"), forest))
    )
    if memberships.isEmpty():
        return forest
    item_sets = contents.join(memberships, "node", "left_semi").select(
        "node", items_fn(col("content")).alias("items")
    )
    nodes = materialize_table(
        memberships.join(_build_bitmaps(item_sets, threshold), "node")
    )
    return union_find(
        _find_cross_cluster_edges(
            materialize_table(_generate_candidate_pairs(nodes, threshold)), verify_pairs
        ),
        forest,
    )


def _find_cross_cluster_edges(
    pairs: DataFrame, verify_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return at least one verified edge for each cluster pair with a true match in `_generate_candidate_pairs` output."""
    cluster_keys = ["low_root", "high_root"]
    pair_keys = ["a", "b"]
    min_distances = pairs.groupBy(*cluster_keys).agg(
        expr("min(struct(distance, a, b)) AS pair")
    )
    closest = materialize_lookup(
        min_distances.select(*cluster_keys, "pair.a", "pair.b")
    )
    edges = verify_pairs(closest)
    merged = materialize_lookup(closest.join(edges, pair_keys).select(*cluster_keys))
    unverified = materialize_table(
        pairs.join(merged, cluster_keys, "left_anti")
        .join(closest, pair_keys, "left_anti")
        .select(*pair_keys)
    )
    return edges if unverified.isEmpty() else edges.union(verify_pairs(unverified))


def _with_similarity(
    pairs: DataFrame,
    contents: DataFrame,
    items_fn: Callable,
    similarity_fn: Callable | None,
    threshold: float,
) -> DataFrame:
    """Compute `similarity` for each pair. It may be null if the union size alone proves it is below `threshold`."""
    for side in "ab":
        pairs = pairs.join(
            contents.selectExpr(f"node AS {side}", f"content AS content_{side}"), side
        )
    left = col("content_a")
    right = col("content_b")
    if similarity_fn:
        return pairs.select("a", "b", similarity_fn(left, right).alias("similarity"))
    item_sets = pairs.select(
        "a", "b", items_fn(left).alias("x"), items_fn(right).alias("y")
    )
    with_union_size = item_sets.withColumn("either", size(array_union("x", "y")))
    upper_bound = expr("(size(x) - either + size(y)) / either")
    exact = expr("size(array_intersect(x, y)) / either")
    return with_union_size.select(
        "a", "b", when(upper_bound >= threshold, exact).alias("similarity")
    )


def _unresolved_memberships(members: DataFrame) -> DataFrame:
    """Collect each node's memberships (`seats`) in buckets that contain multiple clusters, at most one per band."""
    cluster_sizes = members.groupBy("bucket", "root").count()
    largest = cluster_sizes.groupBy("bucket").agg(
        expr("max(struct(count, root)) AS main"), expr("count(*) AS classes")
    )
    unresolved = materialize_lookup(
        largest.where("classes > 1").selectExpr(
            "bucket", "main.root AS main", "main.count AS united"
        )
    )
    membership = (
        "struct(bucket, root <> main AS stray, members, members - united AS strays)"
    )
    return (
        members.join(unresolved, "bucket")
        .groupBy("node", "root")
        .agg(expr(f"collect_list({membership}) AS seats"))
    )


def _build_bitmaps(item_sets: DataFrame, threshold: float) -> DataFrame:
    """Build bitmaps by toggling one bit per item. Hamming distance is a lower bound on the symmetric difference size.

    Pairs are compared at the bitmap width of the smaller set, so each set also gets a bitmap at the width of any
    smaller set that could match it.

    An item's top bits select its bitmap word, so each word's items form a contiguous range of the sorted set, found
    by binary search. This lets each bitmap be built within a single row, regardless of set size.
    """

    def build_scale_expr(size_expr: str) -> str:
        return f"int(greatest(ceil(log2({size_expr} / {_ITEMS_PER_BITMAP_WORD})), 0))"

    sorted_sets = item_sets.selectExpr(
        "node", "sort_array(array_distinct(items)) AS items"
    ).withColumn("size", size("items"))
    with_scales = sorted_sets.selectExpr(
        "*",
        "transform(sequence(length(bin(size)) - 1, 0), power -> shiftleft(1, power)) AS steps",
        f"explode(sequence({build_scale_expr(f'size * {threshold}D')}, {build_scale_expr('size')})) AS scale",
    )
    word_min = "shiftleft(bigint(word), 64 - scale) ^ shiftleft(1L, 63)"
    bisect_expr = "aggregate(steps, 0, (n, step) -> if(get(items, n + step - 1) < lowest, n + step, n))"
    starts = f"transform(transform(sequence(0, shiftleft(1, scale) - 1), word -> {word_min}), lowest -> {bisect_expr})"
    word_bits = "aggregate(sequence(start, stop - 1), 0L, (bits, at) -> bits ^ shiftleft(1L, int(items[at] & 63)))"
    stops = "array_append(slice(starts, 2, size(starts)), size)"
    return with_scales.withColumn("starts", expr(starts)).selectExpr(
        "node",
        "size",
        "scale",
        f"zip_with(starts, {stops}, (start, stop) -> if(start < stop, {word_bits}, 0L)) AS bitmap",
        f"scale = {build_scale_expr('size')} AS own_scale",
    )


def _generate_candidate_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct cross-cluster pairs that pass the bitmap filter.

    Each pair joins a node outside its bucket's largest cluster to a bucket member from another cluster. Rows include
    both cluster roots, smaller first, and `distance`, the bitmap Hamming distance divided by the sum of the set sizes.
    """
    # Summing scalar columns uses codegen, which is many times faster than summing array elements.
    word_cols = {
        f"word_{i}": coalesce(get("bitmap", i), lit(0)) for i in range(_NARROW_WORDS)
    }
    flattened = nodes.withColumns(
        word_cols | {"bitmap": F.slice("bitmap", _NARROW_WORDS + 1, size("bitmap"))}
    )
    memberships = flattened.selectExpr(
        "*", "seats.bucket AS buckets", "inline(seats)"
    ).drop("seats")
    n_tile_rows = f"ceil(strays / {TILE_ROWS})"
    n_tile_cols = f"ceil(members / {TILE_ROWS})"
    minority_members = memberships.where("stray").selectExpr(
        "*",
        f"pmod(xxhash64(node), {n_tile_rows}) AS tile_row",
        f"explode(sequence(0, {n_tile_cols} - 1)) AS tile_column",
    )
    all_members = memberships.selectExpr(
        "*",
        f"explode(sequence(0, {n_tile_rows} - 1)) AS tile_row",
        f"pmod(xxhash64(node), {n_tile_cols}) AS tile_column",
    )
    scalar_distance = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in word_cols
    )
    array_distance = "aggregate(zip_with(a.bitmap, b.bitmap, (x, y) -> bit_count(x ^ y)), 0, (n, bits) -> n + bits)"
    hamming_distance = (
        f"({scalar_distance} + if(size(a.bitmap) > 0, {array_distance}, 0))"
    )
    return (
        minority_members.alias("a")
        .join(
            all_members.alias("b").hint("merge"),
            ["bucket", "scale", "tile_row", "tile_column"],
        )
        .where(
            f"""a.root <> b.root AND (NOT b.stray OR a.node < b.node) AND (a.own_scale OR b.own_scale)
            AND {hamming_distance} <= (a.size + b.size) * {(1 - threshold) / (1 + threshold)}D
            AND bucket = array_min(array_intersect(a.buckets, b.buckets))"""
        )
        .selectExpr(
            "a.node AS a",
            "b.node AS b",
            "least(a.root, b.root) AS low_root",
            "greatest(a.root, b.root) AS high_root",
            f"{hamming_distance} / (a.size + b.size) AS distance",
        )
    )
