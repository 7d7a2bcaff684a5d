"""Descriptive statistics for item features and classes, including histogram and box plot data.

Most functions scan their input several times, so it should be stored or materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, greatest

from sparecast.frames import unpivot_features
from sparecast.functions.numbers import TOLERANCE, percent, round_half_even
from sparecast.functions.sql import array_of, quoted, explode_with_keys
from sparecast.operators.quantiles import compute_exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_PERCENTILES = {
    f"p{pct:02d}": pct / 100 for pct in (1, 5, 10, 25, 50, 75, 90, 95, 97, 99)
}
_RAW_MOMENTS = (
    "count(value) AS n",
    "avg(value) AS mean",
    "stddev_samp(value) AS deviation",
    "min(value) AS min_value",
    "max(value) AS max_value",
    "skewness(value) AS g1",
    "kurtosis(value) AS g2",
)
_MOMENTS = (
    "n",
    "mean",
    "if(n < 2, NULL, if(min_value < max_value, deviation, 0d)) AS std",
    "min_value",
    "max_value",
    "if(n < 3, NULL, if(min_value < max_value, g1 * sqrt(n * (n - 1d)) / (n - 2), 0d)) AS skewness",
    "if(n < 4, NULL, if(min_value < max_value, ((n + 1) * g2 + 6) * (n - 1) / (n - 2) / (n - 3), 0d)) AS kurtosis",
)


def compute_moments(values: DataFrame, by: Sequence[str] = ("feature",)) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max, skewness and kurtosis of `value` per group.

    Spark returns population skewness and kurtosis. Here they are corrected for sample size (G1 and G2), and
    are 0 for a constant group.
    """
    return values.groupBy(*by).agg(*map(expr, _RAW_MOMENTS)).selectExpr(*by, *_MOMENTS)


def description(
    values: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the moments and named exact quantiles of `value` per group, with no extra pass for the moments."""
    stats = compute_exact_quantiles(
        values, by, quantiles, beside=[expr(aggregate) for aggregate in _RAW_MOMENTS]
    )
    return stats.selectExpr(*by, *_MOMENTS, *quantiles)


def compute_feature_distributions(
    items: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's moments, exact percentiles, and max-to-p97 and min-to-p01 ratios."""
    return description(
        unpivot_features(items, features), ["feature"], _PERCENTILES
    ).selectExpr(
        "feature",
        "n",
        "mean",
        "std",
        "min_value",
        "max_value",
        *_PERCENTILES,
        "skewness",
        "kurtosis",
        "try_divide(max_value, p97) AS max_to_p97",
        "abs(try_divide(min_value, p01)) AS min_to_p01",
    )


def compute_feature_histograms(
    items: DataFrame, features: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count each feature's values in equal-width bins from its minimum to its maximum, including empty bins.

    A value on an interior edge goes in the higher bin. All values of a constant feature go in the first bin.
    """
    values = unpivot_features(items, features).where("value IS NOT NULL")
    ranges = values.groupBy("feature").agg(
        F.min("value").alias("low"),
        expr(f"(max(value) - min(value)) / {bins} AS width"),
    )
    bin_expr = f"int(least(floor(coalesce(try_divide(value - low, width), 0) + {TOLERANCE}) + 1, {bins})) AS bin"
    # Safe to broadcast: one row per feature.
    counts = (
        values.join(broadcast(ranges), "feature")
        .groupBy("feature", expr(bin_expr))
        .count()
    )
    return (
        ranges.selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        .join(counts, ["feature", "bin"], "left")
        .selectExpr(
            "feature",
            "bin",
            "low + (bin - 1) * width AS lower_edge",
            "low + bin * width AS upper_edge",
            "coalesce(count, 0) AS items",
        )
    )


def compute_boxplot_stats(items: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's quartiles, whiskers and outlier counts using the 1.5 * IQR rule."""
    values = unpivot_features(items, features)
    fence_offset = f"(1.5d * (q3 - q1) + {TOLERANCE})"
    # Safe to broadcast: one row per feature.
    return (
        values.join(
            broadcast(compute_exact_quantiles(values, ["feature"], QUARTILES)),
            "feature",
        )
        .selectExpr(
            "*",
            f"value < q1 - {fence_offset} AS too_low",
            f"value > q3 + {fence_offset} AS too_high",
        )
        .groupBy("feature", *QUARTILES)
        .agg(
            expr("min(value) FILTER (WHERE NOT too_low) AS low_whisker"),
            expr("max(value) FILTER (WHERE NOT too_high) AS high_whisker"),
            expr("count_if(too_low) AS low_outliers"),
            expr("count_if(too_high) AS high_outliers"),
        )
    )


def flag_dominant_features(
    scaled_items: DataFrame,
    features: Sequence[str],
    max_std: float = 3,
    max_abs: float = 8,
) -> DataFrame:
    """Flag features whose spread after scaling is still large enough to dominate distance calculations."""
    magnitude = greatest(F.abs("min_value"), F.abs("max_value"))
    return compute_moments(unpivot_features(scaled_items, features)).select(
        "feature",
        "mean",
        "std",
        "min_value",
        "max_value",
        expr("max_value - min_value AS value_range"),
        (
            (round_half_even("std", 2) > max_std)
            | (round_half_even(magnitude, 2) > max_abs)
        )
        .eqNullSafe(True)
        .alias("needs_review"),
    )


def unpivot_class_labels(
    items: DataFrame, class_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot class columns into (variable, label) rows, dropping null labels."""
    labels = expr(array_of(f"string({quoted(name)})" for name in class_cols))
    return items.select(
        *keep, explode_with_keys(class_cols, labels).alias("variable", "label")
    ).where("label IS NOT NULL")


def compute_class_distribution(
    items: DataFrame, class_cols: Sequence[str]
) -> DataFrame:
    """Compute the item count and percentage for each label within each class column."""
    counts = (
        unpivot_class_labels(items, class_cols)
        .groupBy("variable", "label")
        .agg(count("*").alias("items"))
    )
    return counts.withColumn(
        "pct", percent("items", F.sum("items").over(Window.partitionBy("variable")))
    )


def compute_class_crosstab(
    items: DataFrame, row_var: str, column_var: str
) -> DataFrame:
    """Compute the item count for each pair of labels and its percentage within the `row_var` label."""
    counts = items.groupBy(row_var, column_var).agg(count("*").alias("items"))
    return counts.withColumn(
        "pct", percent("items", F.sum("items").over(Window.partitionBy(row_var)))
    )


def compute_class_profiles(
    items: DataFrame, class_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute summary statistics for each feature, grouped by class column and label."""
    group_cols = ["variable", "label", "feature"]
    values = unpivot_features(
        unpivot_class_labels(items, class_cols, keep=features),
        features,
        keep=["variable", "label"],
    )
    return (
        description(values, group_cols, {"median": 0.5})
        .withColumn(
            "pct",
            percent("n", F.sum("n").over(Window.partitionBy("variable", "feature"))),
        )
        .selectExpr(
            *group_cols,
            "n AS items",
            "pct",
            "mean",
            "median",
            "std",
            "min_value",
            "max_value",
        )
    )
