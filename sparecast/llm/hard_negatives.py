"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Rows are ranked by label and vector norm, then split into equal-sized shards so that large labels and heavily duplicated
vectors do not cause task skew. Each anchor first searches the shards containing its label for positives. Their scores
give a lower bound on a negative's norm, which determines the shards to search for negatives. Each shard search is an
exact `CoordinateIndex` query, and tasks emit only the top-k rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from sparecast.errors import ConfigurationError
from sparecast.llm.arrays import concat_ranges, row_indices
from sparecast.llm.coordinate_index import (
    PRUNING_TOLERANCE,
    TopK,
    CoordinateIndex,
    PruningSettings,
)
from sparecast.llm.storage import materialize_lookup, materialize_table
from sparecast.operators.ranking import rank_globally, top_n_per_group

_MAX_SCORE = 2**62
_HIT_COLUMNS = ("anchor", "positive", "place", "id", "score")


@dataclass(frozen=True)
class MiningSettings:
    """Number of positives and negatives to mine, and the hard-negative range as percentages of a positive's score.

    Each task searches at most `tile_rows` rows for up to roughly the same number of anchors.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    tile_rows: int = 16_384
    pruning: PruningSettings = PruningSettings()

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.tile_rows) < 1
            or not 0 <= self.least_percent <= self.most_percent
        ):
            raise ConfigurationError(f"Cannot mine with {self}")


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), or null if the scaled value is non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < float(_MAX_SCORE), floor(scaled))

    return transform(vector, quantize_component)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) rows per anchor-positive pair.

    `embeddings` needs an integer `id`, an integer `label` and an integer array `vector`; `is_anchor` may reference any
    of its columns. Rows are scored by inner product with the anchor and ranked by descending score, then ascending id.
    Positives are the top-ranked rows with the anchor's label, excluding the anchor itself. Each positive's negatives
    are the top-ranked rows with a different label within the configured percentage range of its score, so a positive
    that scores below 0 has none.

    Rows with a null id, label, vector or component are dropped, as are vectors with a norm above 2^31, whose scores
    could overflow a long. Shorter and empty vectors are zero-padded. Rows are deduplicated on id, label and vector,
    and other columns are ignored. The result is empty if there are no rows or no anchors.
    """
    indexed = _assign_shards(embeddings, is_anchor, settings.tile_rows)
    anchors = indexed.where("is_anchor").select(
        col("place").alias("anchor"), "id", "label", "vector", "length"
    )

    label_shard_ranges = materialize_lookup(
        indexed.groupBy("label").agg(
            F.min("shard").alias("first"), F.max("shard").alias("last")
        )
    )
    full_range_sql = f"array(struct(0L AS positive, {-2 * _MAX_SCORE + 1}L AS low, {2 * _MAX_SCORE - 1}L AS high))"
    positive_queries = anchors.join(label_shard_ranges, "label").selectExpr(
        "*", f"{full_range_sql} AS windows", "explode(sequence(first, last)) AS shard"
    )
    positives = materialize_table(
        _search_shards(indexed, positive_queries, settings, same_label=True).selectExpr(
            "anchor",
            "place AS positive",
            "id AS positive_id",
            "score AS positive_score",
        )
    )

    negative_queries = anchors.join(
        _compute_score_ranges(positives, settings), "anchor"
    )
    negatives = _search_shards(
        indexed,
        _route_anchors_to_shards(negative_queries, indexed),
        settings,
        same_label=False,
    )
    return (
        negatives.join(positives, ["anchor", "positive"])
        .join(anchors.selectExpr("anchor", "id AS anchor_id"), "anchor")
        .selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
    )


def _assign_shards(
    embeddings: DataFrame, is_anchor: Column, shard_rows: int
) -> DataFrame:
    """Return the valid, deduplicated rows with their norm (`length`), global rank (`place`) and `shard`."""
    typed_rows = embeddings.select(
        col("id").cast("long"),
        col("label").cast("long"),
        col("vector").cast("array<long>"),
        is_anchor.alias("is_anchor"),
    )
    valid_rows = (
        typed_rows.withColumn(
            "length",
            expr("sqrt(aggregate(vector, 0d, (sum, x) -> sum + double(x) * x))"),
        )
        .where(f"id IS NOT NULL AND label IS NOT NULL AND length <= sqrt({_MAX_SCORE})")
        .groupBy("id", "label", "vector", "length")
        .agg(F.max("is_anchor").alias("is_anchor"))
    )
    ranked = rank_globally(
        valid_rows, ["label", desc("length"), "id", xxhash64("vector")]
    )
    return materialize_table(
        ranked.withColumn("shard", expr(f"(place - 1) div {shard_rows}"))
    )


def _compute_score_ranges(positives: DataFrame, settings: MiningSettings) -> DataFrame:
    """Compute the integer hard-negative score range [`low`, `high`] for each positive, grouped by anchor."""

    def build_bound_sql(percent: int) -> str:
        return f"CAST(positive_score AS decimal(20)) * {percent} / 100"

    max_long = 2 * _MAX_SCORE - 1
    return (
        positives.selectExpr(
            "anchor",
            "positive",
            f"greatest(ceil({build_bound_sql(settings.least_percent)}), {-max_long}) AS low",
            f"least(floor({build_bound_sql(settings.most_percent)}), {max_long}) AS high",
        )
        .where("low <= high")
        .groupBy("anchor")
        .agg(
            expr(
                "collect_list(struct(positive, bigint(low) AS low, bigint(high) AS high)) AS windows"
            )
        )
    )


def _route_anchors_to_shards(anchors: DataFrame, indexed: DataFrame) -> DataFrame:
    """Route each anchor to the shards whose maximum norm is large enough to reach one of its score ranges."""
    shard_max_norms = materialize_lookup(
        indexed.groupBy("shard").agg(F.max("length").alias("longest"))
    )
    return (
        anchors.withColumn(
            "shard",
            explode(sequence(lit(0).cast("long"), lit(shard_max_norms.count() - 1))),
        )
        .join(shard_max_norms, "shard")
        .where(f"array_min(windows.low) <= length * longest * {1 + PRUNING_TOLERANCE}d")
    )


def _search_shards(
    indexed: DataFrame,
    routed_anchors: DataFrame,
    settings: MiningSettings,
    same_label: bool,
) -> DataFrame:
    """Return the top rows per score range with their `rank`. Shards with many anchors are replicated across tasks."""
    k = settings.positives if same_label else settings.negatives
    tile_counts = materialize_lookup(
        routed_anchors.groupBy("shard").agg(
            expr(f"ceil(count(*) / {settings.tile_rows}) AS tiles")
        )
    )
    replicated_rows = indexed.join(tile_counts, "shard").selectExpr(
        "shard",
        "explode(sequence(0, tiles - 1)) AS tile",
        "place",
        "id",
        "label",
        "vector",
    )
    salted_anchors = routed_anchors.join(tile_counts, "shard").selectExpr(
        "shard AS visited",
        "pmod(xxhash64(anchor), tiles) AS tile",
        "struct(anchor, label, vector, windows) AS visitor",
    )

    def search_tile(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        hits = _find_hits(
            rows, anchors["visitor"].combine_chunks(), k, settings.pruning, same_label
        )
        return pa.table(
            list(np.hstack([np.empty((len(_HIT_COLUMNS), 0), np.int64), *hits])),
            names=_HIT_COLUMNS,
        )

    tiles = replicated_rows.groupBy("shard", "tile").cogroup(
        salted_anchors.groupBy("visited", "tile")
    )
    tile_hits = tiles.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )
    candidates = tile_hits.withColumnRenamed("place", "row")
    ranked = top_n_per_group(
        candidates, ["anchor", "positive"], [desc("score"), "id", "row"], k
    )
    return ranked.selectExpr(
        "anchor", "positive", "place AS rank", "row AS place", "id", "score"
    )


def _find_hits(
    rows: pa.Table,
    anchors: pa.StructArray,
    k: int,
    pruning: PruningSettings,
    same_label: bool,
) -> Iterator[np.ndarray]:
    """Yield `_HIT_COLUMNS` for each score range, using per-label indexes for positives and one index for negatives."""
    rows = rows.sort_by([("id", "ascending"), ("place", "ascending")])
    row_numbers, ids, labels = (
        rows[name].to_numpy() for name in ("place", "id", "label")
    )
    anchor_row_numbers, anchor_labels = (
        anchors.field(name).to_numpy() for name in ("anchor", "label")
    )
    vectors, queries = _to_padded_matrices(
        rows["vector"].combine_chunks(), anchors.field("vector")
    )
    if same_label:
        groups = (
            (np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label))
            for label in np.unique(anchor_labels)
        )
    else:
        groups = [(np.arange(len(rows)), np.arange(len(anchors)))]

    for candidate_indices, anchor_indices in groups:
        index = CoordinateIndex(vectors[candidate_indices], pruning)
        keys, excluded_keys = (
            (row_numbers[candidate_indices], anchor_row_numbers)
            if same_label
            else (labels[candidate_indices], anchor_labels)
        )
        for anchor_idx in anchor_indices:
            score_ranges = anchors.field("windows")[anchor_idx].as_py()
            top_k_lists = [
                TopK(score_range["low"], score_range["high"], k)
                for score_range in score_ranges
            ]
            index.search(
                queries[anchor_idx], top_k_lists, keys != excluded_keys[anchor_idx]
            )
            for score_range, top_k in zip(score_ranges, top_k_lists, strict=True):
                hit_indices = candidate_indices[top_k.rows]
                columns = (
                    anchor_row_numbers[anchor_idx],
                    score_range["positive"],
                    row_numbers[hit_indices],
                    ids[hit_indices],
                    top_k.scores,
                )
                yield np.stack(np.broadcast_arrays(*columns))


def _to_padded_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padding all of them to the same width."""
    sizes = [column.value_lengths().to_numpy() for column in columns]
    matrices = [
        np.zeros((len(column), np.concatenate(sizes).max(initial=0)), np.int64)
        for column in columns
    ]
    for matrix, column, lengths in zip(matrices, columns, sizes, strict=True):
        matrix[row_indices(lengths), concat_ranges(0, lengths)] = (
            column.flatten().to_numpy()
        )
    return matrices
