"""Quality metrics and profiles for any item segmentation, such as K-Means clusters or behaviour classes.

Each distinct value of a column in `label_cols` is a segment. The items are scanned several times, so
they should be stored or materialized first.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    row_number,
    sqrt,
)

from sparecast.frames import (
    collect_bounded,
    unpivot_features,
    create_local_df,
    create_lookup_df,
)
from sparecast.functions.distances import summed_distances
from sparecast.functions.numbers import first_match, round_half_even
from sparecast.functions.sql import point
from sparecast.operators.cells import sample_group_anchors, mean_point, aggregate_cells
from sparecast.operators.profiling import unpivot_class_labels, compute_moments

_MAX_SEGMENTS = 1_000
_ANCHORS_PER_SEGMENT = 96
_DISTANCE_EPSILON = 1e-12
# Distances computed by matrix multiplication are only accurate to about the square root of machine epsilon.
_ESTIMATED_DISTANCE_EPSILON = 1e-6
_NUM_TOP_FEATURES = 5


def compute_segment_quality(
    items: DataFrame, features: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    """Compute inertia and the Calinski-Harabasz (1974) and Davies-Bouldin (1979) indices for each label column.

    A higher Calinski-Harabasz and a lower Davies-Bouldin index mean more compact, better separated segments. Each
    index is null if there is only one segment or its denominator is zero.
    """
    segment_key = ["variable", "label"]
    points = unpivot_class_labels(
        items.withColumn("point", point(features)), label_cols, keep=["point"]
    )
    centroids = points.groupBy(*segment_key).agg(
        mean_point(len(features)).alias("centre")
    )
    centroid_lookup = create_lookup_df(
        items.sparkSession,
        collect_bounded(centroids, _MAX_SEGMENTS, "segments"),
        "variable string, label string, centre array<double>",
    )
    squared_distance_sql = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(features))
    )
    segment_stats = (
        points.join(centroid_lookup, segment_key)
        .withColumn("squared", expr(squared_distance_sql))
        .groupBy(*segment_key, "centre")
        .agg(
            count("*").alias("size"),
            F.sum("squared").alias("inertia"),
            avg(sqrt("squared")).alias("radius"),
        )
    )
    rows = [
        (label_col, *_compute_quality_indices(list(segments)))
        for label_col, segments in groupby(
            sorted(segment_stats.collect()), key=lambda row: row.variable
        )
    ]
    return create_local_df(
        items.sparkSession,
        rows,
        "variable string, n bigint, k int, inertia double, calinski_harabasz double, davies_bouldin double",
    )


def _compute_quality_indices(
    segments: list[Row],
) -> tuple[int, int, float, float | None, float | None]:
    centroids, sizes, radii = (
        np.array([row[name] for row in segments])
        for name in ("centre", "size", "radius")
    )
    n = int(sizes.sum())
    k = len(segments)
    inertia = sum(row.inertia for row in segments)

    calinski_harabasz = davies_bouldin = None
    if 1 < k < n and radii.max() > _DISTANCE_EPSILON:
        between_dispersion = sizes @ ((centroids - sizes @ centroids / n) ** 2).sum(
            axis=1
        )
        calinski_harabasz = (between_dispersion / (k - 1)) / (inertia / (n - k))
    centroid_distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    np.fill_diagonal(centroid_distances, np.inf)
    if k > 1 and centroid_distances.min() > _DISTANCE_EPSILON:
        davies_bouldin = (
            ((radii[:, None] + radii) / centroid_distances).max(axis=1).mean()
        )
    return n, k, inertia, calinski_harabasz, davies_bouldin


def compute_segment_silhouettes(
    items: DataFrame, features: Sequence[str], label_cols: Sequence[str], seed: int = 42
) -> DataFrame:
    """Compute the mean Euclidean silhouette (Rousseeuw, 1987) per segment and overall (the row with a null label).

    The exact score needs all pairwise distances, and MLlib's linear-time algorithm only holds for squared
    distances. Instead, each item is compared with a bounded summary of each segment (see `cells`). The result is exact
    for segments of up to 96 distinct points, and accurate to a few thousandths for larger ones.
    """
    segment_sizes = (
        unpivot_class_labels(items, label_cols).groupBy("variable", "label").count()
    )
    segments = sorted(collect_bounded(segment_sizes, _MAX_SEGMENTS, "segments"))
    if not segments:
        return create_local_df(
            items.sparkSession,
            [],
            "variable string, label string, items bigint, silhouette double",
        )
    segment_label_cols = [label_col for label_col, _, _ in segments]
    segment_lookup = create_lookup_df(
        items.sparkSession,
        [
            (
                *row,
                group_id,
                segment_label_cols.index(row.variable),
                segment_label_cols.count(row.variable),
            )
            for group_id, row in enumerate(segments)
        ],
        "variable string, label string, size bigint, group int, first_group int, groups int",
    )

    points = items.withColumn("point", point(features))
    members = unpivot_class_labels(points, label_cols, keep=["item_id", "point"]).join(
        segment_lookup, ["variable", "label"]
    )
    summaries = aggregate_cells(
        members, sample_group_anchors(members, _ANCHORS_PER_SEGMENT, seed)
    )

    other_groups_sql = (
        "array_remove(sequence(first_group, first_group + groups - 1), group)"
    )
    silhouette_sql = f"if(b IS NOT NULL AND greatest(a, b) > {_ESTIMATED_DISTANCE_EPSILON}, (b - a) / greatest(a, b), NULL)"
    return (
        unpivot_class_labels(
            points.withColumn("sums", summed_distances("point", summaries)),
            label_cols,
            keep=["sums"],
        )
        .join(segment_lookup, ["variable", "label"])
        .withColumn("sizes", lit([float(size) for _, _, size in segments]))
        .selectExpr(
            "variable",
            "label",
            "try_divide(sums[group], size - 1) AS a",
            f"array_min(transform({other_groups_sql}, rival -> sums[rival] / sizes[rival])) AS b",
        )
        .groupingSets([["variable", "label"], ["variable"]], "variable", "label")
        .agg(
            count("*").alias("items"),
            expr(f"avg(coalesce({silhouette_sql}, 0d)) AS silhouette"),
        )
    )


def compute_segment_profiles(
    raw_df: DataFrame, scaled_df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compare each segment's feature means with the overall means, given the same items before and after scaling.

    `z` is the segment mean minus the overall mean, in standard deviations. The five features with the
    largest |z| are flagged `distinctive`; the five with the largest |centre| in scaled space are flagged `dominant`.
    """

    def compute_segment_means(items: DataFrame, output_col: str) -> DataFrame:
        unpivoted_df = unpivot_features(
            items.where(isnotnull(label_col)), features, keep=[label_col]
        )
        return unpivoted_df.groupBy(
            col(label_col).cast("string").alias("segment"), "feature"
        ).agg(count("*").alias("items"), avg("value").alias(output_col))

    def is_top_feature(metric: str) -> Column:
        window = Window.partitionBy("segment").orderBy(
            round_half_even(F.abs(metric), 9).desc_nulls_last(), "feature"
        )
        return row_number().over(window) <= _NUM_TOP_FEATURES

    z = round_half_even("z", 2)
    level = first_match(
        [
            (z >= 1, "very_high"),
            (z >= 0.5, "high"),
            (z <= -1, "very_low"),
            (z <= -0.5, "low"),
        ],
        "medium",
    )
    return (
        compute_segment_means(raw_df, "raw_mean")
        .join(
            compute_segment_means(scaled_df, "centre").drop("items"),
            ["segment", "feature"],
        )
        .join(compute_moments(unpivot_features(raw_df, features)), "feature")
        .withColumn("z", expr("try_divide(raw_mean - mean, std)"))
        .select(
            "segment",
            "feature",
            "items",
            "raw_mean",
            "z",
            level.alias("level"),
            is_top_feature("z").alias("distinctive"),
            "centre",
            is_top_feature("centre").alias("dominant"),
        )
    )
