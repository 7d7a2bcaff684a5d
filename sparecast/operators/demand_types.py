"""Label each cluster with a demand type inferred from its items' series, and with candidate models for that type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, count, expr

from sparecast.config import ClusterLabel, ClusterSettings
from sparecast.functions import series
from sparecast.operators.features import with_demand_features
from sparecast.periods import WINDOW_MONTHS

# Cut-offs from Syntetos, Boylan and Croston (2005): average demand interval (ADI) and squared CV of demand sizes.
_INFREQUENT, _UNEVEN = 1.32, 0.49
# Trend thresholds for the ratio of mean demand in the last six months to that of all 24.
_GROWING, _FADING = 1.25, 0.75
_SEASONAL_CORRELATION = 0.4
_RECENT_MONTHS = 6

_PATTERNS = {
    (False, False): "smooth",
    (False, True): "erratic",
    (True, False): "intermittent",
    (True, True): "lumpy",
}
_CANDIDATE_MODELS = {
    "steady": ("mean_12", "damped_trend"),
    "growing": ("mean_12", "damped_trend", "auto_arima", "gradient_boosting"),
    "fading": ("mean_12", "damped_trend", "tsb", "gradient_boosting"),
    "smooth": ("auto_arima",),
    "erratic": ("random_forest",),
    "intermittent": ("croston_sba", "tsb"),
    "lumpy": ("croston_sba", "tsb", "random_forest"),
    "seasonal": (
        "seasonal_naive",
        "seasonal_smoothing",
        "random_forest",
        "gradient_boosting",
    ),
    "high volume": ("random_forest",),
    "low volume": (),
}
_NO_HISTORY_LABEL = ClusterLabel("unknown", ("mean_12",))


def resolve_cluster_labels(
    clustered: DataFrame, settings: ClusterSettings
) -> tuple[ClusterLabel, ...]:
    """Return the configured labels, or infer one per cluster from the mean demand profile of its items.

    `clustered` must have `cluster` and `series` columns.
    """
    if settings.labels:
        settings.require_enough_labels()
        return settings.labels
    sales = series.clip_negatives(series.last("series", WINDOW_MONTHS))
    momentum = f"try_divide({series.mean(series.last(sales, _RECENT_MONTHS))}, {series.mean(sales)})"
    profiles = (
        with_demand_features(clustered.select("cluster", "series"))
        .groupBy("cluster")
        .agg(
            expr(f"coalesce(avg({momentum}), 1) AS momentum"),
            count("*").alias("items"),
            avg("mean_qty").alias("mean_qty"),
            avg("active_months").alias("active_months"),
            expr("avg(active_cv * active_cv) AS unevenness"),
            avg("seasonal_corr").alias("seasonal_corr"),
        )
    )
    rows = profiles.collect()
    overall_mean_qty = sum(row.mean_qty * row.items for row in rows) / max(
        sum(row.items for row in rows), 1
    )
    labels = {row.cluster: _infer_label(row, overall_mean_qty) for row in rows}
    return tuple(
        labels.get(cluster, _NO_HISTORY_LABEL) for cluster in range(settings.count)
    )


def _infer_label(profile: Row, overall_mean_qty: float) -> ClusterLabel:
    trend = (
        "growing"
        if profile.momentum >= _GROWING
        else "fading" if profile.momentum <= _FADING else "steady"
    )
    traits = [
        trend,
        _PATTERNS[
            profile.active_months * _INFREQUENT < WINDOW_MONTHS,
            profile.unevenness > _UNEVEN,
        ],
    ]
    if profile.seasonal_corr >= _SEASONAL_CORRELATION and trend == "steady":
        traits.append("seasonal")
    traits.append(
        "high volume" if profile.mean_qty >= overall_mean_qty else "low volume"
    )
    models = dict.fromkeys(
        model for trait in traits for model in _CANDIDATE_MODELS[trait]
    )
    return ClusterLabel(", ".join(traits), tuple(models))
