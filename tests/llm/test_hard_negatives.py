import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sparecast.errors import ConfigurationError
from sparecast.frames import create_local_df
from sparecast.llm.coordinate_index import (
    TopK,
    CoordinateIndex,
    PruningSettings,
    feasible_ranges,
)
from sparecast.llm.hard_negatives import MiningSettings, mine_hard_negatives, quantize
from tests.builders import collect_sorted_tuples
from tests.llm.plain_versions import hard_negatives

SCHEMA = "id long, label long, vector array<long>"
SMALL_TILES = MiningSettings(
    tile_rows=70,
    pruning=PruningSettings(focus_coordinates=3, least_rows=4, most_rows=16),
)


def random_vectors(seed, count, width=6):
    """Generate integer vectors with widely varying norms, many small enough to produce tied scores."""
    rng = np.random.default_rng(seed)
    return np.rint(
        rng.normal(size=(count, width)) * rng.lognormal(1, 1, (count, 1))
    ).astype(np.int64)


def collect_hard_negatives(spark, rows, settings=MiningSettings(), every=1):
    return collect_sorted_tuples(
        mine_hard_negatives(
            create_local_df(spark, rows, SCHEMA), col("id") % every == 0, settings
        )
    )


@pytest.mark.parametrize("low", [-(2**62), -40, 0, 25])
@pytest.mark.parametrize("width", [1, 2, 6])
def test_index_search_matches_full_scan(low, width):
    vectors = random_vectors(1, 600, width)
    eligible_mask = np.arange(600) % 5 > 0
    index = CoordinateIndex(vectors, SMALL_TILES.pruning)
    for query in random_vectors(2, 40, width):
        top_k_lists = [TopK(low, 2**62, 5), TopK(low, low + 30, 5)]
        index.search(query, top_k_lists, eligible_mask)
        ranked = sorted(
            (-score, row)
            for row, score in enumerate((vectors @ query).tolist())
            if eligible_mask[row]
        )
        for top_k, high in zip(top_k_lists, [2**62, low + 30], strict=True):
            assert (
                top_k.rows.tolist()
                == [row for score, row in ranked if low <= -score <= high][:5]
            )


def test_coordinate_pruning_skips_most_equal_norm_vectors():
    directions = np.random.default_rng(3).normal(size=(20_000, 8))
    vectors = np.rint(
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)

    def count_verified(pruning):
        return CoordinateIndex(vectors, pruning).search(
            vectors[0], [TopK(900_000, 2**62, 5)], np.ones(len(vectors), bool)
        )

    assert count_verified(PruningSettings(focus_coordinates=0)) == len(vectors)
    assert 0 < count_verified(PruningSettings()) < len(vectors) / 20


def test_feasible_ranges_are_tight():
    lower_bounds, upper_bounds = feasible_ranges(
        np.cos(np.radians([0, 50, 170])), np.cos(np.radians(20))
    )
    np.testing.assert_allclose(
        [lower_bounds, upper_bounds],
        np.cos(np.radians([[20, 70, 180], [0, 30, 150]])),
        atol=2e-6,
    )


@pytest.mark.parametrize("mining", [MiningSettings(), SMALL_TILES])
def test_mining_matches_brute_force_with_skewed_labels_and_vectors(spark, mining):
    rows = [
        (id_, id_ % 11 if id_ % 2 else 0, vector if id_ % 3 else [3, 1, 0, -2, 0, 1])
        for id_, vector in enumerate(random_vectors(4, 330).tolist())
    ]
    expected = hard_negatives(rows, lambda id_: id_ % 4 == 0)
    assert len(expected) > 250
    assert collect_hard_negatives(spark, rows, mining, every=4) == expected


def test_handles_dirty_rows_and_column_name_collisions(spark):
    large_value = 2**30 + 1
    rows = [
        *[
            (1, 0, [4, 1]),
            (1, 0, [4, 1]),
            (1, 1, [4, 0]),
            (2, 0, [4, 1]),
            (3, 1, [4]),
            (4, 1, [4, 0, *[1] * 5_000]),
        ],
        *[
            (5, 0, []),
            (6, 1, [0, 0]),
            (7, 0, [-4, -1]),
            (8, 1, [-4, -1]),
            (9, 7, [1, 1]),
        ],
        *[(None, 0, [4, 1]), (10, None, [4, 1]), (11, 0, None), (12, 1, [4, None])],
        *[
            (13, 2, [large_value, 1]),
            (14, 2, [large_value, 2]),
            (15, 3, [large_value, 1]),
            (16, 3, [large_value, 3]),
        ],
    ]
    vectors_df = create_local_df(spark, [*rows, (17, 3, [2**40])], SCHEMA)
    colliding_df = vectors_df.withColumns(
        dict.fromkeys(["place", "shard", "length", "is_anchor", "score"], lit("mine"))
    )
    actual = collect_sorted_tuples(
        mine_hard_negatives(colliding_df, col("score") == "mine")
    )
    assert actual == hard_negatives(rows, lambda id_: True)
    assert [row[3] for row in actual if row[:2] == (13, 14)] == [15]


def test_returns_empty_result_without_rows_or_anchors(spark):
    assert (
        collect_hard_negatives(spark, [])
        == collect_hard_negatives(spark, [(1, 0, [1]), (3, 1, [1])], every=2)
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    floats = create_local_df(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None, 3e38],)],
        "v array<float>",
    )
    assert floats.select(quantize("v")).first()[0] == [128, -1, None, None, None, None]


def test_rejects_invalid_settings():
    with pytest.raises(ConfigurationError):
        MiningSettings(least_percent=101)
