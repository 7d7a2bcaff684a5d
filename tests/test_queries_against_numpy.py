"""Check the fitting and estimation queries against NumPy and pandas reference results on the sample tables."""

import numpy as np
import pytest

from sparecast.config import CLUSTER_FEATURES
from sparecast.queries import clustering, profiling, stages
from sparecast.queries.statements import load_sql_statements
from tests import plain_numpy
from tests.builders import collect_by_key, collect_column_by_key
from tests.comparison import run_sql

FEATURES = list(CLUSTER_FEATURES)


def index_by_item(pdf):
    return pdf.set_index("item_id").sort_index()


def run_reference_sql(name, data_dir):
    return index_by_item(run_sql(load_sql_statements()[name], data_dir).to_pandas())


@pytest.fixture(scope="module")
def raw(sample_dir):
    return run_reference_sql("clustering_input", sample_dir).join(
        run_reference_sql("behaviour_classes", sample_dir)
    )


@pytest.fixture(scope="module")
def scaled(raw):
    return np.apply_along_axis(plain_numpy.scaled, 0, raw[FEATURES].to_numpy(float))


@pytest.fixture(scope="module")
def clusters(spark, sample_dir):
    return index_by_item(stages.item_clustering(spark, sample_dir).toPandas())


def test_scaled_features(spark, sample_dir, scaled):
    np.testing.assert_allclose(
        index_by_item(profiling.scaled_features(spark, sample_dir).toPandas()),
        scaled,
        atol=1e-6,
    )


def test_scale_dominance(spark, sample_dir, scaled):
    std_by_feature = collect_column_by_key(
        profiling.scale_dominance(spark, sample_dir), "std", key="feature"
    )
    assert [std_by_feature[name] for name in FEATURES] == pytest.approx(
        scaled.std(axis=0, ddof=1)
    )


def test_preprocessing_plan(spark, sample_dir, raw, scaled):
    plan = (
        profiling.preprocessing_plan(spark, sample_dir)
        .toPandas()
        .set_index("feature")
        .loc[FEATURES]
    )
    np.testing.assert_allclose(plan.skew_before, raw[FEATURES].skew())
    np.testing.assert_allclose(
        plan.kurtosis_after, (raw[FEATURES] * 0 + scaled).kurt(), atol=1e-5
    )


def test_power_transform_fit(spark, sample_dir, raw):
    lambdas = collect_column_by_key(
        profiling.power_transform_fit(spark, sample_dir), "yj_lambda", key="feature"
    )
    actual = lambdas
    assert actual == pytest.approx(
        {
            name: plain_numpy.find_best_power(raw[name].to_numpy(float))
            for name in FEATURES
        },
        abs=1e-6,
    )


def test_approx_feature_quantiles(spark, sample_dir, raw):
    estimates = profiling.approx_feature_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 7 * len(FEATURES)
    for feature, pct, n, value in estimates:
        assert (
            (raw[feature] < value - 1e-9).sum() - 1
            <= n * pct / 100
            <= (raw[feature] <= value + 1e-9).sum() + 1
        )


def test_item_clustering(clusters, scaled):
    labels = clusters.cluster.to_numpy()
    centroid_distances = plain_numpy.distances(
        scaled, plain_numpy.means(scaled, labels)
    )
    sizes = np.bincount(labels)
    assert sizes.tolist() == sorted(sizes, reverse=True)
    assert clusters.cluster_items.tolist() == sizes[labels].tolist()
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99
    np.testing.assert_allclose(
        clusters.distance, centroid_distances[np.arange(len(labels)), labels], atol=1e-6
    )
    assert plain_numpy.inertia(
        scaled, labels
    ) <= 1.01 * plain_numpy.best_inertia_of_ten(scaled, 4)


def test_cluster_summary(spark, sample_dir, raw, clusters):
    summary = clustering.cluster_summary(spark, sample_dir).toPandas()
    medians = summary.pivot(index="cluster", columns="feature", values="median")[
        FEATURES
    ]
    np.testing.assert_allclose(
        medians, raw[FEATURES].groupby(clusters.cluster).median(), atol=1e-9
    )


def test_cluster_model_reuse(spark, sample_dir, clusters):
    assignments = index_by_item(
        clustering.cluster_model_reuse(spark, sample_dir).toPandas()
    )
    items_with_sales = run_reference_sql("forecast_eligibility", sample_dir).query(
        "units_24m > 0"
    )
    assert assignments.fitted.to_dict() == items_with_sales.eligible.to_dict()
    assert assignments[assignments.fitted].cluster.tolist() == clusters.cluster.tolist()
    np.testing.assert_allclose(
        assignments[assignments.fitted].distance, clusters.distance, atol=0.03
    )
    assert np.isfinite(assignments.distance).all()


def test_cluster_baseline_selection(spark, sample_dir, clusters):
    totals = run_reference_sql("baseline_totals", sample_dir).join(
        clusters.cluster, how="inner"
    )
    totals["miss"] = totals.error.abs()
    sums = totals.groupby(["family", "cluster", "model"])[
        ["miss", "actual_total"]
    ].sum()
    best_models = (
        (100 * sums.miss / sums.actual_total)
        .round(2)
        .groupby(["family", "cluster"])
        .idxmin()
    )
    selection = collect_by_key(
        stages.cluster_baseline_selection(spark, sample_dir), "item_id", "family"
    )
    assert len(selection) == 2 * len(clusters)
    assert {(row.family, row.cluster, row.model) for row in selection.values()} == set(
        best_models
    )


def test_cluster_count_sweep(spark, sample_dir, scaled, clusters):
    sweep = collect_by_key(clustering.cluster_count_sweep(spark, sample_dir), "k")
    assert sorted(sweep) == list(range(2, 10))
    total_ss = scaled.var(axis=0).sum() * len(scaled)
    for k, row in sweep.items():
        assert row.inertia <= 1.03 * plain_numpy.best_inertia_of_ten(scaled, k)
        assert row.calinski_harabasz == pytest.approx(
            (total_ss - row.inertia) / (k - 1) / (row.inertia / (row.n - k))
        )
    actual = sweep[4].silhouette
    assert actual == pytest.approx(
        plain_numpy.silhouette_scores(scaled, clusters.cluster.to_numpy()).mean(),
        abs=0.005,
    )


def test_clustering_comparison(spark, sample_dir, raw, scaled):
    for k, group in (
        clustering.clustering_comparison(spark, sample_dir).toPandas().groupby("k")
    ):
        pivoted = group.pivot(index="cluster", columns="feature")
        sizes = pivoted["items"].iloc[:, 0].to_numpy()
        labels = plain_numpy.distances(
            scaled, pivoted["centre"][FEATURES].to_numpy()
        ).argmin(axis=1)
        np.testing.assert_allclose(
            np.bincount(labels, minlength=k), sizes, atol=0.01 * len(scaled)
        )
        np.testing.assert_allclose(
            sizes @ pivoted["raw_mean"][FEATURES] / len(scaled), raw[FEATURES].mean()
        )


def test_segment_quality(spark, sample_dir, raw, scaled):
    inertias = collect_column_by_key(
        clustering.segment_quality(spark, sample_dir), "inertia", key="variable"
    )
    variables = ("frequency_class", "trend_class", "variability_class")
    assert inertias == pytest.approx(
        {name: plain_numpy.inertia(scaled, raw[name].to_numpy()) for name in variables}
    )


def test_segment_silhouette(spark, sample_dir, raw, scaled):
    scored = raw.assign(
        score=plain_numpy.silhouette_scores(scaled, raw.trend_class.to_numpy())
    )
    expected = scored.groupby("trend_class").score.mean().to_dict() | {
        "all": scored.score.mean()
    }
    actual = collect_column_by_key(
        clustering.segment_silhouette(spark, sample_dir), "silhouette", key="segment"
    )
    assert actual == pytest.approx(expected, abs=0.005)


def test_segment_profiles(spark, sample_dir, raw):
    profiles = (
        clustering.segment_profiles(spark, sample_dir)
        .toPandas()
        .pivot(index="segment", columns="feature")
    )
    z = (raw.groupby("frequency_class")[FEATURES].mean() - raw[FEATURES].mean()) / raw[
        FEATURES
    ].std()
    np.testing.assert_allclose(profiles["z"][FEATURES], z)
    np.testing.assert_array_equal(
        profiles["distinctive"][FEATURES], z.abs().rank(axis=1, ascending=False) <= 5
    )
    np.testing.assert_array_equal(
        profiles["level"][FEATURES] == "medium", z.round(2).abs() < 0.5
    )


def test_pca_projection(spark, sample_dir, scaled):
    centred = scaled - scaled.mean(axis=0)
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    components = np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in components[:3]]
    )
    actual = index_by_item(
        clustering.pca_projection(spark, sample_dir).toPandas()
    ).to_numpy()
    np.testing.assert_allclose(actual[:, :3], centred @ components.T, atol=1e-5)
    np.testing.assert_allclose(
        actual[0, 3:], singular_values[:3] ** 2 / (singular_values**2).sum(), atol=1e-6
    )


def test_clustering_agreement(spark, sample_dir):
    agreement = collect_column_by_key(
        clustering.clustering_agreement(spark, sample_dir),
        "adjusted_rand",
        key="method",
    )
    assert agreement["hierarchical_cluster"] > 0.2
    assert agreement["mixture_cluster"] > 0.2
