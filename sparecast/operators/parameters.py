"""Planner-maintained parameter sheets: stocked brands, coverage targets and life cycles.

Duplicate keys in a sheet resolve to the first row, so accidental duplicates cannot fan out a join with items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, count, isnull, lit, min_by

from sparecast.functions.text import name_key, parse_number
from sparecast.guards import require_columns
from sparecast.operators.quality import duplicate_keys

CLASSIFICATION_COLUMNS = ("category", "subcategory", "item_type")


def get_stocked_brands(brand_params: DataFrame) -> DataFrame:
    """Return the distinct normalized `name` of each stocked brand."""
    return (
        _with_brand_key(brand_params)
        .where("stocked")
        .selectExpr("brand_key AS name")
        .distinct()
    )


def with_coverage_targets(items: DataFrame, brand_params: DataFrame) -> DataFrame:
    """Add `target_months` by brand (0 if missing or non-numeric) and flag unlisted brands with `needs_review`."""
    targets = (
        _with_brand_key(brand_params)
        .groupBy("brand_key")
        .agg(
            min_by(coalesce(parse_number("target_months"), lit(0.0)), "row_no").alias(
                "listed_months"
            )
        )
    )
    return (
        items.withColumn("brand_key", name_key("brand"))
        .join(targets, "brand_key", "left")
        .withColumns(
            {
                "target_months": coalesce("listed_months", lit(0.0)),
                "needs_review": isnull("listed_months"),
            }
        )
        .drop("brand_key", "listed_months")
    )


def get_brand_coverage_targets(items: DataFrame, brand_params: DataFrame) -> DataFrame:
    """Return one row per brand in `items` with its item count and coverage target."""
    return with_coverage_targets(
        items.groupBy("brand").agg(count("*").alias("items")), brand_params
    )


def find_brands_without_target(items: DataFrame) -> DataFrame:
    """Return item counts for the brands that `with_coverage_targets` could not match in the sheet."""
    return items.where("needs_review").groupBy("brand").agg(count("*").alias("items"))


def find_duplicate_brands(brand_params: DataFrame, strict: bool = False) -> DataFrame:
    """Return the brands listed more than once in the sheet, ignoring case and spacing."""
    return duplicate_keys(_with_brand_key(brand_params), ["brand_key"], strict)


def _with_brand_key(brand_params: DataFrame) -> DataFrame:
    return brand_params.withColumn("brand_key", name_key("brand")).where(
        "brand_key IS NOT NULL"
    )


def lifecycle_template(articles: DataFrame) -> DataFrame:
    """Return the catalogue's distinct classifications with a null `lifecycle_months` for planners to fill in."""
    require_columns(articles, CLASSIFICATION_COLUMNS, "articles")
    return (
        articles.select(*CLASSIFICATION_COLUMNS)
        .distinct()
        .withColumn("lifecycle_months", lit(None).cast("int"))
    )


def with_lifecycle(items: DataFrame, lifecycle_params: DataFrame) -> DataFrame:
    """Look up each item's `lifecycle_months` by classification, overwriting any existing value.

    The join is null-safe. `matched` distinguishes a classification missing from the sheet from one left blank.
    """
    require_columns(items, CLASSIFICATION_COLUMNS, "items")
    require_columns(
        lifecycle_params,
        [*CLASSIFICATION_COLUMNS, "row_no", "lifecycle_months"],
        "lifecycle_params",
    )
    # Array equality treats null elements as equal, so one array join key replaces three null-safe comparisons.
    join_key = array(*CLASSIFICATION_COLUMNS)
    lifecycle_lookup = lifecycle_params.groupBy(join_key.alias("classification")).agg(
        lit(True).alias("matched"),
        min_by("lifecycle_months", "row_no").alias("lifecycle_months"),
    )
    return (
        items.drop("matched", "lifecycle_months")
        .withColumn("classification", join_key)
        .join(lifecycle_lookup, "classification", "left")
        .fillna({"matched": False})
        .drop("classification")
    )
