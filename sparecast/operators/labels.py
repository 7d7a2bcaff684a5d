"""Assign labels to items and join them to other tables without duplicating or dropping rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, lit, min_by, struct

from sparecast.config import ClusterLabel
from sparecast.frames import join_with_skew
from sparecast.functions.numbers import percent
from sparecast.functions.text import normalize_join_key, strip


def with_cluster_labels(items: DataFrame, labels: Sequence[ClusterLabel]) -> DataFrame:
    """Add the `demand_type` and the comma-separated `candidate_models` configured for each item's `cluster`."""
    return items.withColumns(
        {
            "demand_type": get(lit([label.demand_type for label in labels]), "cluster"),
            "candidate_models": get(
                lit([", ".join(label.candidate_models) for label in labels]), "cluster"
            ),
        }
    )


def compute_cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Return one row per cluster with its labels, item count and percentage of all items."""
    sizes = labelled.groupBy("cluster", "demand_type", "candidate_models").agg(
        count("*").alias("items")
    )
    return sizes.withColumn("pct", percent("items", labelled.agg(count("*")).scalar()))


def with_review_metadata(
    items: DataFrame, reviewed_by: str, review_date: date, comment: str
) -> DataFrame:
    """Add the label review metadata and use the candidate models as a provisional `forecast_model`."""
    return items.withColumns(
        {
            "forecast_model": col("candidate_models"),
            "reviewed_by": lit(reviewed_by),
            "review_date": lit(review_date),
            "review_comment": lit(comment),
        }
    )


def join_labels_on_trimmed_code(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join `labels` on the whitespace-trimmed `item_id` and add a `matched` flag.

    The join key is trimmed on both sides. Labels that share a trimmed key are deduplicated by keeping the one
    with the smallest original `item_id`.
    """
    label_cols = [name for name in labels.columns if name != "item_id"]
    deduplicated_labels = (
        _with_code_key(labels)
        .groupBy("code")
        .agg(min_by(struct(*label_cols), "item_id").alias("label"))
        .selectExpr("code AS item_id", "true AS matched", "label.*")
    )
    trimmed = df.withColumn("item_id", strip("item_id"))
    return join_with_skew(trimmed, deduplicated_labels, "item_id", "left").fillna(
        {"matched": False}
    )


def find_duplicate_codes(labels: DataFrame) -> DataFrame:
    """Return the trimmed codes that occur more than once in `labels`."""
    return (
        _with_code_key(labels)
        .groupBy("code")
        .agg(count("*").alias("row_count"))
        .where("row_count > 1")
    )


def find_unmatched_codes(labelled: DataFrame) -> DataFrame:
    """Return the codes left unmatched by `join_labels_on_trimmed_code`, with their row counts."""
    return (
        labelled.where("NOT matched")
        .groupBy("item_id")
        .agg(count("*").alias("row_count"))
    )


def _with_code_key(labels: DataFrame) -> DataFrame:
    return labels.withColumn("code", normalize_join_key("item_id")).where(
        "code IS NOT NULL"
    )
