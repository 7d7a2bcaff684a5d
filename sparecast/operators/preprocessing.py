"""Feature clipping, transformation and robust scaling, so that no feature dominates distance calculations.

Fitting runs several aggregations, so its input should be stored or materialized. It produces a few parameters
per feature, which are applied in a single projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from sparecast.frames import run_concurrently, unpivot_features, create_local_df
from sparecast.functions.sql import double_literal, quoted
from sparecast.operators.power_transform import fit_powers, yeo_johnson
from sparecast.operators.profiling import QUARTILES, compute_moments
from sparecast.operators.quantiles import find_quantile_neighbours

_KURTOSIS_THRESHOLD = 5.0
_CLIP_SKEW_THRESHOLD = 2.0
_TRANSFORM_SKEW_THRESHOLD = 1.0
_CLIP_IQR_MULTIPLIER = 2.0
_SPREAD_EPSILON = 1e-12

_SCALING_SCHEMA = (
    "feature string, lower_limit double, upper_limit double, treatment string, yj_lambda double, "
    "median double, spread double"
)


@dataclass(frozen=True)
class FeatureScaling:
    """Fitted parameters for one feature. The methods return SQL for its value after each preprocessing step."""

    feature: str
    lower_limit: float | None = None
    upper_limit: float | None = None
    treatment: str = "none"
    yj_lambda: float | None = None
    median: float = 0.0
    spread: float = 1.0

    def clipped(self) -> str:
        value = f"double({quoted(self.feature)})"
        if self.lower_limit is None:
            return value
        return f"least(greatest({value}, {double_literal(self.lower_limit)}), {double_literal(self.upper_limit)})"

    def treated(self) -> str:
        if self.treatment == "log1p":
            return f"log1p(greatest({self.clipped()}, 0d))"
        if self.treatment == "yeo_johnson":
            return yeo_johnson(self.clipped(), double_literal(self.yj_lambda))
        return self.clipped()

    def scaled(self) -> str:
        return f"({self.treated()} - {double_literal(self.median)}) / {double_literal(self.spread)}"


Scaling = Sequence[FeatureScaling]


def fit_scaling(items: DataFrame, features: Sequence[str]) -> list[FeatureScaling]:
    """Fit each feature's clip limits, transform, and the median and interquartile range used for scaling.

    The features must be finite and non-null (see `quality.coerce_numeric`).
    """
    values = unpivot_features(items, features)
    neighbours = find_quantile_neighbours(values, ["feature"], list(QUARTILES.values()))
    moments, quartile_rows = run_concurrently(
        items.sparkSession,
        [lambda: _collect_moments(items, features), neighbours.collect],
    )
    if not moments:
        return [FeatureScaling(name) for name in features]
    quartiles = {
        name: sorted(row for row in quartile_rows if row.feature == name)
        for name in features
    }

    scaling = [
        FeatureScaling(name, *_compute_clip_limits(moments[name], quartiles[name]))
        for name in features
    ]
    clipped = _apply_step(FeatureScaling.clipped, items, scaling)
    transforms = {
        name: _choose_transform(stats)
        for name, stats in _collect_moments(clipped, features).items()
    }
    fits = fit_powers(
        clipped, [name for name in features if transforms[name] == "yeo_johnson"]
    )
    powers = {name: fit.power for name, fit in fits.items()}
    scaling = [
        replace(
            spec, treatment=transforms[spec.feature], yj_lambda=powers.get(spec.feature)
        )
        for spec in scaling
    ]
    return _with_centre_and_spread(items.sparkSession, scaling, quartiles)


def apply_scaling(items: DataFrame, scaling: Scaling) -> DataFrame:
    """Replace each feature with its scaled value. The 'log1p' transform treats negative values as 0."""
    return _apply_step(FeatureScaling.scaled, items, scaling)


def build_scaling_table(spark: SparkSession, scaling: Scaling) -> DataFrame:
    """Return the fitted parameters as a DataFrame. Deserialize a row with `FeatureScaling(**row.asDict())`."""
    return create_local_df(spark, map(astuple, scaling), _SCALING_SCHEMA)


def audit_scaling(items: DataFrame, scaling: Scaling) -> DataFrame:
    """Report each feature's clip limits and transform, with skewness and kurtosis before and after each step."""
    features = [spec.feature for spec in scaling]

    def compute_stage_stats(df: DataFrame, stage: str, *extra_exprs: str) -> DataFrame:
        return compute_moments(unpivot_features(df, features)).selectExpr(
            "feature",
            f"skewness AS skew_{stage}",
            f"kurtosis AS kurtosis_{stage}",
            *extra_exprs,
        )

    raw_stats = compute_stage_stats(items, "before")
    clipped_stats = compute_stage_stats(
        _apply_step(FeatureScaling.clipped, items, scaling), "clipped"
    )
    transformed_stats = compute_stage_stats(
        _apply_step(FeatureScaling.treated, items, scaling),
        "after",
        "min_value AS min_after",
        "max_value AS max_after",
    )
    return (
        build_scaling_table(items.sparkSession, scaling)
        .join(raw_stats, "feature", "left")
        .join(clipped_stats, "feature", "left")
        .join(transformed_stats, "feature", "left")
        .selectExpr(
            *raw_stats.columns,
            "lower_limit IS NOT NULL AS clipped",
            "lower_limit",
            "upper_limit",
            *clipped_stats.columns[1:],
            "treatment",
            "yj_lambda",
            *transformed_stats.columns[1:],
        )
    )


def _apply_step(
    step: Callable[[FeatureScaling], str], items: DataFrame, scaling: Scaling
) -> DataFrame:
    return items.withColumns({spec.feature: expr(step(spec)) for spec in scaling})


def _collect_moments(items: DataFrame, features: Sequence[str]) -> dict[str, Row]:
    """Collect each feature's moments. Skewness and kurtosis default to 0 when there are too few rows."""
    rows = (
        compute_moments(unpivot_features(items, features))
        .fillna(0, ["skewness", "kurtosis"])
        .collect()
    )
    return {row.feature: row for row in rows}


def _interpolate(lower: float, upper: float, fraction: float) -> float:
    return lower + (upper - lower) * fraction


def _compute_clip_limits(
    stats: Row, quartiles: Sequence[Row]
) -> tuple[float, float] | tuple[None, None]:
    q1, _, q3 = (_interpolate(row.lower, row.upper, row.fraction) for row in quartiles)
    if q3 - q1 > _SPREAD_EPSILON and (
        stats.kurtosis >= _KURTOSIS_THRESHOLD
        or abs(stats.skewness) >= _CLIP_SKEW_THRESHOLD
    ):
        return q1 - _CLIP_IQR_MULTIPLIER * (q3 - q1), q3 + _CLIP_IQR_MULTIPLIER * (
            q3 - q1
        )
    return None, None


def _choose_transform(stats: Row) -> str:
    """Choose a transform, if any. log1p only compresses a non-negative right tail, so negatives need Yeo-Johnson."""
    has_negatives = stats.min_value < 0
    skew = abs(stats.skewness) if has_negatives else stats.skewness
    if skew < _TRANSFORM_SKEW_THRESHOLD and stats.kurtosis < _KURTOSIS_THRESHOLD:
        return "none"
    return "yeo_johnson" if has_negatives else "log1p"


def _with_centre_and_spread(
    spark: SparkSession,
    scaling: Scaling,
    quartiles: dict[str, list[Row]],
) -> list[FeatureScaling]:
    """Set the median and interquartile range of each transformed feature without another pass over the data.

    Clipping and both transforms are monotonic, so the raw values adjacent to each quartile remain adjacent
    to it afterwards. Only those six values per feature need to be transformed.
    """
    columns = [
        [value for row in quartiles[spec.feature] for value in (row.lower, row.upper)]
        for spec in scaling
    ]
    schema = ", ".join(f"{quoted(spec.feature)} double" for spec in scaling)
    transformed = _apply_step(
        FeatureScaling.treated,
        create_local_df(spark, zip(*columns, strict=True), schema),
        scaling,
    ).collect()
    fitted = []
    for spec in scaling:
        q1, median, q3 = (
            _interpolate(lower[spec.feature], upper[spec.feature], row.fraction)
            for lower, upper, row in zip(
                transformed[::2],
                transformed[1::2],
                quartiles[spec.feature],
                strict=True,
            )
        )
        fitted.append(
            replace(
                spec,
                median=median,
                spread=q3 - q1 if q3 - q1 > _SPREAD_EPSILON else 1.0,
            )
        )
    return fitted
