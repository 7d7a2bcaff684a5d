import numpy as np
import pytest

from sparecast.operators.power_transform import fit_powers
from sparecast.operators.preprocessing import (
    FeatureScaling,
    apply_scaling,
    fit_scaling,
    audit_scaling,
)
from sparecast.operators.profiling import flag_dominant_features
from tests import plain_numpy
from tests.builders import collect_by_key, collect_column_by_key, points

DISTRIBUTIONS = np.column_stack(
    [
        range(1, 21),
        [*range(1, 20), 1000],
        [0] * 18 + [5, 50],
        [-50, -5] + [0] * 18,
        [0.1] * 20,
        [0, 4, 6, 8] + [9, 10] * 8,
    ]
)
FEATURES = [f"x{axis}" for axis in range(DISTRIBUTIONS.shape[1])]


def test_selects_clipping_and_transform_per_distribution(spark):
    items_df = points(spark, DISTRIBUTIONS[:, :5])
    audit = collect_by_key(
        audit_scaling(items_df, fit_scaling(items_df, FEATURES[:5])), "feature"
    )
    assert [(row.clipped, row.treatment) for _, row in sorted(audit.items())] == [
        (False, "none"),
        (True, "log1p"),
        (False, "log1p"),
        (False, "yeo_johnson"),
        (False, "none"),
    ]
    outlier = audit["x1"]
    assert (outlier.lower_limit, outlier.upper_limit) == (-13.25, 34.25)
    assert (
        outlier.skew_before,
        outlier.kurtosis_before,
        outlier.skew_clipped,
    ) == pytest.approx((4.4676, 19.9715, 1.2925), abs=1e-4)
    assert outlier.max_after == pytest.approx(np.log1p(34.25))


@pytest.mark.parametrize("size", [1, 3, 20])
def test_scaled_values_match_pandas(spark, size):
    items_df = points(spark, DISTRIBUTIONS[:size])
    actual = (
        apply_scaling(items_df, fit_scaling(items_df, FEATURES))
        .toPandas()
        .sort_values("item_id")[FEATURES]
    )
    np.testing.assert_allclose(
        actual,
        np.apply_along_axis(plain_numpy.scaled, 0, DISTRIBUTIONS[:size]),
        atol=1e-6,
    )


def test_fitted_powers_maximise_log_likelihood(spark):
    rng = np.random.default_rng(5)
    normal = rng.normal(size=(5, 500))
    matrix = np.column_stack(
        [
            np.exp(3 + normal[0]),
            normal[1] ** 3 * 50,
            1 - np.exp(normal[2]),
            normal[3] / 50,
            normal[4] > 2,
        ]
    )
    for values, fit in zip(
        matrix.T, fit_powers(points(spark, matrix), FEATURES[:5]).values(), strict=True
    ):
        assert fit.power == pytest.approx(plain_numpy.find_best_power(values), abs=1e-5)
        assert fit.log_likelihood == pytest.approx(
            plain_numpy.log_likelihood(values, fit.power)
        )


def test_fitted_power_is_stable_for_large_values_and_one_for_constants(spark):
    # For values far above 1 the optimal power is scale-invariant, and for log-normal data it is near 0.
    values = np.exp(np.random.default_rng(5).normal(size=500))
    fits = fit_powers(
        points(spark, np.c_[values * 1e7, values * 1e14, [3] * 500]), FEATURES[:3]
    )
    assert fits["x0"].power == pytest.approx(0, abs=0.1)
    assert fits["x1"].power == pytest.approx(fits["x0"].power, abs=1e-5)
    assert fits["x2"] == (1, None)


def test_log_transform_clips_unseen_negative_value_to_zero(spark):
    scaling = [FeatureScaling("x0", treatment="log1p", median=1.0, spread=2.0)]
    assert apply_scaling(points(spark, np.c_[[-4]]), scaling).first().x0 == -0.5


def test_flags_features_with_high_variance_or_extreme_values(spark):
    items_df = points(spark, np.c_[[0] * 19 + [8], [0] * 19 + [-8.1], [-4, 4] * 10])
    review_flags = collect_column_by_key(
        flag_dominant_features(items_df, FEATURES[:3]), "needs_review", key="feature"
    )
    assert review_flags == {"x0": False, "x1": True, "x2": True}
