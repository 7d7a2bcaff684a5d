import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count, desc

from sparecast import frames
from sparecast.frames import unpivot_features, create_local_df
from sparecast.operators import correlation, profiling, quantiles, ranking
from sparecast.operators.quantiles import (
    QuantileSearchConfig,
    compute_approx_percentiles,
    compute_exact_quantiles,
)
from tests.builders import (
    collect_by_key,
    collect_column_by_key,
    points,
    collect_sorted_tuples,
)

PROBABILITIES = {"p0": 0, "p1": 0.01, "p25": 0.25, "p50": 0.5, "p97": 0.97, "p100": 1}


def generate_edge_case_columns(size):
    """Return five columns: continuous, heavily tied, binary, sorted, and near-constant with one extreme outlier."""
    rng = np.random.default_rng(size)
    return np.column_stack(
        [
            rng.lognormal(size=size),
            rng.poisson(0.7, size),
            np.arange(size) % 2,
            np.arange(size),
            np.append(1e9, 1 + 1e-9 * rng.random(size - 1)),
        ]
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 101, 4_000, 7_001, 120_000])
def test_quantiles_are_exact_at_any_size(spark, many_partitions, size):
    matrix = generate_edge_case_columns(size)
    features = [f"x{i}" for i in range(matrix.shape[1])]
    values_df = unpivot_features(points(spark, matrix), features)
    actual = collect_by_key(
        compute_exact_quantiles(values_df, ["feature"], PROBABILITIES), "feature"
    )
    expected = np.quantile(matrix, list(PROBABILITIES.values()), axis=0).T
    np.testing.assert_allclose(
        [actual[name][1:] for name in features], expected, rtol=1e-13
    )


def test_quantile_search_narrows_intervals_until_within_task_sort_limit(
    spark, many_partitions, monkeypatch
):
    pass_results, original_fn = [], quantiles._tallied
    monkeypatch.setattr(
        quantiles,
        "_tallied",
        lambda *args: pass_results.append(original_fn(*args)) or pass_results[-1],
    )
    matrix = generate_edge_case_columns(20_000)
    features = [f"x{i}" for i in range(matrix.shape[1])]
    values_df = unpivot_features(points(spark, matrix).drop("item_id"), features)
    actual = collect_by_key(
        compute_exact_quantiles(
            values_df,
            ["feature"],
            PROBABILITIES,
            selection=QuantileSearchConfig(25, 20),
        ),
        "feature",
    )
    expected = np.quantile(matrix, list(PROBABILITIES.values()), axis=0).T
    np.testing.assert_allclose(
        [actual[name][1:] for name in features], expected, rtol=1e-13
    )
    sort_sizes = [
        len(value)
        for row in pass_results[-1].collect()
        for value in row
        if isinstance(value, list)
    ]
    assert len(pass_results) >= 3 and 0 < max(sort_sizes) <= 20


def test_quantiles_handle_nulls_infinities_and_group_count_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "_BROADCAST_ROWS", 2)
    groups = {
        "some null": [1, None, 4],
        "all null": [None],
        "infinite": [1, np.inf, np.inf],
        None: [7],
    }
    df = create_local_df(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "name string, value double",
    )
    medians_df = compute_exact_quantiles(
        df, ["name"], {"median": 0.5}, beside=[count("*").alias("rows")]
    )
    assert collect_sorted_tuples(medians_df) == [
        ("all null", 1, None),
        ("infinite", 3, np.inf),
        ("some null", 3, 2.5),
    ]


def test_approx_percentiles_are_within_rank_error_bound(spark):
    values_df = spark.range(200_000).selectExpr("'x' AS feature", "double(id) AS value")
    for row in compute_approx_percentiles(
        values_df, ["feature"], [1, 50, 99]
    ).collect():
        assert row.n == 200_000
        assert abs(row.value + 1 - row.n * row.pct / 100) <= row.n / 10_000 + 1


@pytest.mark.parametrize(
    "values",
    [[3], [3, 5], [3, 5, 10], [3, 5, 10, 40], [0.1] * 7, [*range(1, 20), 1000]],
)
def test_moments_match_pandas(spark, values):
    actual = profiling.compute_moments(
        unpivot_features(points(spark, np.c_[values]), ["x0"])
    ).first()
    series = pd.Series(values, dtype=float)
    expected = [
        None if np.isnan(stat) else stat
        for stat in (series.std(), series.skew(), series.kurt())
    ]
    assert [actual.std, actual.skewness, actual.kurtosis] == pytest.approx(expected)


def test_histogram_bins_are_left_closed_and_last_bin_includes_maximum(spark):
    items_df = points(spark, np.c_[[0, 0.3, 0.3, 0.5], [7] * 4])
    counts = [
        row[2]
        for row in collect_sorted_tuples(
            profiling.compute_feature_histograms(items_df, ["x0", "x1"], 5).select(
                "feature", "bin", "items"
            )
        )
    ]
    assert counts == [1, 0, 0, 2, 1] + [4, 0, 0, 0, 0]


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    items_df = points(spark, np.c_[[-9, -1, 2, 3, 3, 3, 4, 7, 7.5]])
    assert collect_sorted_tuples(profiling.compute_boxplot_stats(items_df, ["x0"])) == [
        ("x0", 2, 3, 4, -1, 7, 1, 1)
    ]


def test_global_ranks_and_running_totals_span_partitions(spark, many_partitions):
    amounts = np.random.default_rng(0).choice([0, 0, 0, 5, -2, 40], 5_000)
    ranked_df = ranking.rank_globally(
        points(spark, np.c_[amounts]), [desc("x0"), "item_id"], running_sum="x0"
    )
    actual = ranked_df.toPandas().sort_values(
        ["x0", "item_id"], ascending=[False, True]
    )
    assert actual.place.tolist() == list(range(1, 5_001))
    assert actual.running_total.tolist() == actual.x0.cumsum().tolist()
    assert set(actual.grand_total) == {amounts.sum()}


def test_integer_running_sum_is_exact_beyond_double_precision(spark, many_partitions):
    df = create_local_df(
        spark, [(1, 2**60), (2, None), (3, 1), (4, 1)], "n int, amount long"
    )
    ranked_df = ranking.rank_globally(df, ["n"], running_sum="amount")
    assert [row[3] - 2**60 for row in collect_sorted_tuples(ranked_df)] == [0, 0, 1, 2]


def test_ranks_restart_per_group_including_null_key(spark, many_partitions):
    rows = [("hot", n) for n in range(900)] + [("rare", 5), (None, 8), (None, 9)]
    ranked_df = ranking.rank_within_group(
        create_local_df(spark, rows, "kind string, n int"), "kind", ["n"]
    )
    assert [rank for _, _, rank in collect_sorted_tuples(ranked_df)] == [
        *range(1, 901),
        1,
        1,
        2,
    ]


def test_correlation_is_null_for_constant_feature_or_single_item(spark):
    items_df = points(spark, np.c_[[1, 2, 4], [-2, -4, -8], [0.1] * 3])
    features = ["x0", "x1", "x2"]
    assert collect_sorted_tuples(
        correlation.compute_feature_correlations(items_df, features)
    ) == [
        ("x0", "x1", pytest.approx(-1), True),
        ("x0", "x2", None, False),
        ("x1", "x2", None, False),
    ]
    assert np.isnan(
        correlation.compute_correlation_matrix(items_df.limit(1), features)
    ).all()


def test_dropped_feature_prunes_correlated_features_only_in_same_step(spark):
    # The correlation between two phase-shifted cosine waves is the cosine of their phase difference.
    theta = np.linspace(0, 2 * np.pi, 100, endpoint=False)
    items_df = points(
        spark,
        np.column_stack(
            [np.cos(theta + np.radians(phase)) for phase in (0, 30, 60, 100, 140)]
        ),
    )
    pruned_df = correlation.prune_features(items_df, ["x0", "x1", "x2", "x3", "x4"])
    assert collect_column_by_key(pruned_df, "dropped_in", key="place") == {
        1: None,
        2: 1,
        3: 1,
        4: None,
        5: 2,
    }
