import numpy as np
import pytest

from sparecast.config import ClusterLabel, ClusterSettings
from sparecast.frames import create_local_df
from sparecast.operators import alternative_clusters, density, labels, segments
from sparecast.operators.cluster_choice import sweep_cluster_counts
from sparecast.operators.cluster_model import ClusterModel, fit_cluster_model
from sparecast.operators.demand_types import resolve_cluster_labels
from sparecast.operators.kmeans import fit_kmeans, with_clusters, with_nearest_centre
from sparecast.operators.mixture import with_mixture_clusters
from tests import plain_numpy
from tests.builders import (
    collect_by_key,
    collect_column_by_key,
    points,
    collect_sorted_tuples,
)

AXES = ["x0", "x1", "x2"]


def make_blobs(sizes=(400, 300, 200)):
    """Generate well-separated spherical 3D clusters and their labels, largest cluster first."""
    true_labels = np.repeat(np.arange(len(sizes)), sizes)
    return (
        20 * np.eye(3)[true_labels]
        + np.random.default_rng(2).normal(size=(len(true_labels), 3)),
        true_labels,
    )


def collect_clusters(items_df, features, n_clusters):
    clustered_df = with_clusters(
        items_df, features, fit_kmeans(items_df, features, [n_clusters])[n_clusters]
    )
    return clustered_df.toPandas().sort_values("item_id")


def test_kmeans_recovers_true_clusters_and_numbers_them_by_size(spark):
    matrix, true_labels = make_blobs()
    result_pdf = collect_clusters(points(spark, matrix), AXES, 3)
    assert result_pdf.cluster.tolist() == true_labels.tolist()
    assert result_pdf.cluster_items.unique().tolist() == [400, 300, 200]


def test_kmeans_isolates_outliers_despite_many_duplicates(spark):
    inliers = np.random.default_rng(4).normal(size=(12_000, 3))
    matrix = np.vstack([inliers, np.zeros((6_000, 3)), inliers[:3] + 500])
    assert collect_clusters(
        points(spark, matrix), AXES, 2
    ).cluster_items.unique().tolist() == [18_000, 3]


def test_kmeans_on_unimodal_data_has_low_inertia_and_is_independent_of_partitioning(
    spark, many_partitions
):
    matrix = np.random.default_rng(6).standard_t(5, size=(5_000, 3))
    cluster_ids = collect_clusters(points(spark, matrix), AXES, 5).cluster.to_numpy()
    assert plain_numpy.inertia(
        matrix, cluster_ids
    ) <= 1.02 * plain_numpy.best_inertia_of_ten(matrix, 5)
    assert (
        collect_clusters(points(spark, matrix).repartition(7), AXES, 5).cluster.tolist()
        == cluster_ids.tolist()
    )


def test_fewer_distinct_points_than_k_yields_one_cluster_per_point(spark):
    result_pdf = collect_clusters(
        points(spark, np.c_[[5, 0.1, 0.1, -0.0, 0.0, 0.1]]), ["x0"], 4
    )
    assert result_pdf.cluster.tolist() == [2, 0, 0, 1, 1, 0]
    assert collect_clusters(
        points(spark, np.c_[[9, 1, 5]]), ["x0"], 4
    ).cluster.tolist() == [0, 1, 2]


def test_nearest_centre_breaks_ties_by_lowest_cluster_id(spark):
    row = with_nearest_centre(
        points(spark, np.c_[[1]]), ["x0"], np.c_[[9.0, 2.0, 0.0]]
    ).first()
    assert (row.cluster, row.distance) == (1, 1)


def test_model_round_trips_through_table(spark):
    items_df = points(spark, np.exp(make_blobs()[0] / 5) - [0, 3, 0])
    model, _ = fit_cluster_model(items_df, AXES, count=3)
    restored = ClusterModel.from_table(model.to_table(spark).repartition(3))
    assert restored.scaling == model.scaling
    np.testing.assert_array_equal(restored.centres, model.centres)


def test_sweep_ranks_true_k_first_and_skips_infeasible_k(spark):
    rank_by_k = collect_column_by_key(
        sweep_cluster_counts(points(spark, make_blobs()[0]), AXES, [2, 3, 4]),
        "place",
        key="k",
    )
    assert rank_by_k[3] == 1
    assert list(
        collect_by_key(
            sweep_cluster_counts(points(spark, np.c_[[0, 1, 5, 5]]), ["x0"]), "k"
        )
    ) == [2]


def test_segment_scores_match_known_values_including_degenerate_labellings(spark):
    items_df = points(
        spark,
        np.c_[[0, 2, 10, 12]],
        pairs=list("aabb"),
        one=list("aaaa"),
        each=list("abcd"),
        nested=list("abba"),
    )
    segment_cols = ["pairs", "one", "each", "nested"]
    assert collect_sorted_tuples(
        segments.compute_segment_quality(items_df, ["x0"], segment_cols)
    ) == [
        ("each", 4, 4, 0, None, 0),
        ("nested", 4, 2, 104, 0, None),
        ("one", 4, 1, 104, None, None),
        ("pairs", 4, 2, 4, 50, 0.2),
    ]
    overall_df = segments.compute_segment_silhouettes(
        items_df, ["x0"], segment_cols[:3]
    ).where("label IS NULL")
    actual = collect_column_by_key(overall_df, "silhouette", key="variable")
    assert actual == pytest.approx({"pairs": 0.798, "one": 0, "each": 0}, abs=1e-4)


def test_identical_items_have_zero_silhouette(spark):
    items_df = points(spark, np.full((6, 3), 0.7), group=list("aaabbb"))
    assert {
        row.silhouette
        for row in segments.compute_segment_silhouettes(
            items_df, AXES, ["group"]
        ).collect()
    } == {0}


@pytest.mark.parametrize("dimensions", [1, 3, 8])
def test_silhouette_estimates_are_accurate_with_heavy_tails_and_tiny_segments(
    spark, dimensions
):
    matrix = np.random.default_rng(dimensions).standard_t(2, size=(3_000, dimensions))
    groups = np.array(
        ["alone", "pair", "pair", *np.where(matrix[3:, 0] > 0.8, "high", "low")]
    )
    features = [f"x{axis}" for axis in range(dimensions)]
    result_df = segments.compute_segment_silhouettes(
        points(spark, matrix, group=groups), features, ["group"]
    )
    exact_scores = plain_numpy.silhouette_scores(matrix, groups)
    expected = {None: exact_scores.mean()} | {
        group: exact_scores[groups == group].mean() for group in set(groups)
    }
    assert collect_column_by_key(result_df, "silhouette", key="label") == pytest.approx(
        expected, abs=0.01
    )


def run_alternative_clustering(items_df, **options):
    features = tuple(name for name in items_df.columns if name.startswith("x"))
    settings = ClusterSettings(features=features, **options)
    centroids = fit_kmeans(items_df, features, [settings.count])[settings.count].centres
    return alternative_clusters.with_alternative_clusters(items_df, centroids, settings)


def test_alternative_methods_recover_true_clusters_and_dbscan_flags_outlier(spark):
    matrix, true_labels = make_blobs()
    items_df = points(spark, np.vstack([matrix, [20, -9, -9]]), truth=[*true_labels, 0])
    clustered_df = run_alternative_clustering(items_df, count=3, density_radius=2.5)
    assert [
        item
        for item, is_noise in collect_column_by_key(
            clustered_df, "fits_no_group"
        ).items()
        if is_noise
    ] == ["i00900"]
    ari_df = alternative_clusters.compute_adjusted_rand_index(
        clustered_df, "truth", alternative_clusters.METHODS
    )
    assert collect_column_by_key(
        ari_df, "adjusted_rand", key="method"
    ) == pytest.approx(dict.fromkeys(alternative_clusters.METHODS, 1), abs=0.01)


def test_mixture_isolates_duplicate_points_in_one_component(spark):
    items_df = points(
        spark,
        np.vstack(
            [np.random.default_rng(4).standard_t(2, size=(40, 3)), np.zeros((400, 3))]
        ),
    )
    clustered_df = with_mixture_clusters(
        items_df, AXES, fit_kmeans(items_df, AXES, [4])[4].centres
    )
    cluster_ids = (
        clustered_df.toPandas().sort_values("item_id").mixture_cluster.tolist()
    )
    assert len(set(cluster_ids[40:])) == 1
    assert cluster_ids[-1] not in cluster_ids[:40]


def test_alternative_labels_do_not_depend_on_partitioning(spark):
    items_df = points(spark, np.random.default_rng(8).normal(size=(300, 8)) / 2)
    clustered_dfs = (
        run_alternative_clustering(items_df.repartition(n_partitions), count=3)
        for n_partitions in (1, 2, 7)
    )
    first, *others = (
        collect_sorted_tuples(df.select("item_id", *alternative_clusters.METHODS))
        for df in clustered_dfs
    )
    assert others == [first, first]


def test_alternative_methods_handle_fewer_distinct_points_than_clusters(spark):
    clustered_df = run_alternative_clustering(
        points(spark, np.c_[[0, 0, 9], [1, 1, 9], [2, 2, 9]])
    )
    assert collect_sorted_tuples(
        clustered_df.select(*alternative_clusters.METHODS)
    ) == [(0, 0, -1), (0, 0, -1), (1, 1, -1)]


def test_density_clusters_match_reference_dbscan_in_eight_dimensions(
    spark, monkeypatch
):
    monkeypatch.setattr(density, "_TILE_POINTS", 16)
    true_labels = np.repeat(np.arange(8), 60)
    matrix = 9 * np.eye(8)[true_labels] + np.random.default_rng(3).normal(
        size=(len(true_labels), 8)
    )
    matrix[:9] = matrix[0] + 50
    clustered_df = density.with_density_clusters(
        points(spark, matrix), [f"x{axis}" for axis in range(8)], 2.8, 9
    )
    actual = clustered_df.toPandas().sort_values("item_id").density_cluster.to_numpy()

    distances = plain_numpy.distances(matrix, matrix)
    is_core = (distances <= 2.8).sum(axis=1) >= 9
    components = np.arange(len(matrix))
    for _ in range(20):
        components = np.where(
            is_core & (distances <= 2.8), components, len(matrix)
        ).min(axis=1)
    distances_to_core = np.where(is_core, distances, np.inf)
    expected = np.where(
        distances_to_core.min(axis=1) <= 2.8,
        components[distances_to_core.argmin(axis=1)],
        -1,
    )
    assert (
        len(set(zip(actual, expected, strict=True)))
        == len(set(actual))
        == len(set(expected))
        == 8 + 2
    )
    assert np.array_equal(actual == density.NOISE, expected == -1)


def test_dbscan_distance_computations_scale_linearly_on_dense_data(spark, monkeypatch):
    distance_count = spark.sparkContext.accumulator(0)
    squared_distances = density.squared_distances

    def squared_distances_spy(left, right):
        distance_count.add(len(left) * len(right))
        return squared_distances(left, right)

    monkeypatch.setattr(density, "squared_distances", squared_distances_spy)
    distances_per_item = []
    for n_items in (6_000, 24_000):
        distance_count.value = 0
        dense_df = points(spark, np.random.default_rng(5).uniform(size=(n_items, 2)))
        clustered_df = density.with_density_clusters(dense_df, ["x0", "x1"], 1.5, 8)
        assert collect_sorted_tuples(
            clustered_df.groupBy("density_cluster").count()
        ) == [(0, n_items)]
        distances_per_item.append(distance_count.value / n_items)
    assert 0 < distances_per_item[1] < 1.5 * distances_per_item[0]


def test_dbscan_merges_components_linked_by_single_unsampled_pair(spark, monkeypatch):
    monkeypatch.setattr(density, "_SCOUTS_PER_PIECE", 1)
    # The first two intervals are exactly one radius apart; the gap to the third is slightly larger.
    x_coords = np.concatenate([start + np.arange(65) / 32 for start in (0, 3, 6.01)])
    clustered_df = density.with_density_clusters(
        points(spark, np.c_[x_coords, 0 * x_coords]), ["x0", "x1"], 1, 5
    )
    assert (
        clustered_df.toPandas().sort_values("item_id").density_cluster.tolist()
        == [0] * 130 + [1] * 65
    )


@pytest.mark.parametrize("sizes", [(40, 20, 10, 5, 3), (3, 5, 10, 20, 40)])
def test_labels_are_inferred_from_demand_regardless_of_cluster_size_unless_configured(
    spark, sizes
):
    rates = {
        "growing, smooth, high volume": np.linspace(5, 60, 24),
        "fading, smooth, high volume": np.linspace(60, 5, 24),
        "steady, smooth, high volume": np.full(24, 33),
        "steady, intermittent, seasonal, low volume": np.tile([0, 0, 20], 8),
        "steady, lumpy, low volume": np.array([0, 50, 0, 3, 3] * 5)[:24],
    }
    rng = np.random.default_rng(0)
    rows = [
        (cluster, rng.poisson(rate).astype(float).tolist())
        for cluster, (rate, size) in enumerate(zip(rates.values(), sizes, strict=True))
        for _ in range(size)
    ]
    clustered_df = create_local_df(spark, rows, "cluster int, series array<double>")
    inferred_labels = resolve_cluster_labels(clustered_df, ClusterSettings(count=5))
    assert [label.demand_type for label in inferred_labels] == list(rates)
    assert ["croston_sba" in label.candidate_models for label in inferred_labels] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert ["auto_arima" in label.candidate_models for label in inferred_labels] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert (
        resolve_cluster_labels(
            clustered_df, ClusterSettings(count=5, labels=inferred_labels[::-1])
        )
        == inferred_labels[::-1]
    )


def test_adjusted_rand_index_matches_known_values(spark):
    items_df = points(
        spark,
        np.zeros((4, 1)),
        base=[0, 0, 1, 1],
        renamed=[7, 7, 3, 3],
        split=[0, 0, 1, 2],
        crossed=[0, 1, 0, 1],
    )
    ari_df = alternative_clusters.compute_adjusted_rand_index(
        items_df, "base", ["renamed", "split", "crossed"]
    )
    actual = collect_column_by_key(ari_df, "adjusted_rand", key="method")
    assert actual == pytest.approx({"renamed": 1, "split": 4 / 7, "crossed": -0.5})


def test_cluster_labels_and_size_summary(spark):
    cluster_labels = [
        ClusterLabel("steady", ("Naive", "TSB")),
        ClusterLabel("lumpy", ("Croston",)),
    ]
    labelled_df = labels.with_cluster_labels(
        create_local_df(spark, [(0,), (0,), (0,), (1,)], "cluster int"), cluster_labels
    )
    actual = collect_sorted_tuples(labels.compute_cluster_sizes(labelled_df))
    assert actual == [
        (0, "steady", "Naive, TSB", 3, 75),
        (1, "lumpy", "Croston", 1, 25),
    ]


def test_label_join_preserves_row_count_with_dirty_keys(spark):
    items_df = create_local_df(
        spark, [("7\t",), ("7",), ("x",), (" ",), (None,)], "item_id string"
    )
    lookup_df = create_local_df(
        spark,
        [("7", "second"), (" 7", "first"), ("X", "other"), ("", "blank")],
        "item_id string, segment string",
    )
    labelled_df = labels.join_labels_on_trimmed_code(items_df, lookup_df)
    assert collect_sorted_tuples(labelled_df) == [
        ("", False, None),
        *[("7", True, "first")] * 2,
        ("x", False, None),
        (None, False, None),
    ]
    assert collect_sorted_tuples(labels.find_duplicate_codes(lookup_df)) == [("7", 2)]
    assert collect_sorted_tuples(labels.find_unmatched_codes(labelled_df)) == [
        ("", 1),
        ("x", 1),
        (None, 1),
    ]
