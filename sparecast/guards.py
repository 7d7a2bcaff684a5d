"""Schema and key validations that fail a job before invalid input reaches a join or a write."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from sparecast.errors import KeyViolationError, SchemaError
from sparecast.functions.sql import quoted


def require_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise a `SchemaError` listing any required columns missing from `df`."""
    require_table_columns({table_name: df}, {table_name: required})


def require_table_columns(
    tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]
) -> None:
    """Raise a single `SchemaError` listing any required columns missing across `tables`."""
    missing = [
        f"{table_name}.{column}"
        for table_name, columns in required.items()
        for column in columns
        if column not in tables[table_name].columns
    ]
    if missing:
        raise SchemaError(f"Missing columns: {', '.join(missing)}")


def require_unique(df: DataFrame, key_cols: Sequence[str], description: str) -> None:
    """Raise a `KeyViolationError` unless `key_cols` form a unique, non-null key."""
    null_condition = " OR ".join(f"{quoted(column)} IS NULL" for column in key_cols)
    violations = (
        df.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .where(f"row_count > 1 OR {null_condition}")
    )
    if examples := violations.take(5):
        raise KeyViolationError(
            f"Repeated or null keys in {description}, such as {[row.asDict() for row in examples]}"
        )


def require_one_to_one(attributes: DataFrame, matrix: DataFrame) -> None:
    """Raise a `KeyViolationError` unless every item appears exactly once in each table."""
    item_ids = attributes.selectExpr("item_id", "true AS described").union(
        matrix.selectExpr("item_id", "false")
    )
    counts = item_ids.groupBy("item_id").agg(
        expr("count_if(described) AS attribute_rows"),
        expr("count_if(NOT described) AS matrix_rows"),
    )
    if examples := counts.where("attribute_rows <> 1 OR matrix_rows <> 1").take(5):
        raise KeyViolationError(
            f"Attributes and matrix do not match one to one: {[row.asDict() for row in examples]}"
        )
