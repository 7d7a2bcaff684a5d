"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sparecast.sources.schemas import INPUT_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in [*INPUT_SCHEMAS, "demand_sheet"]:
            table_path = Path(data_dir, f"{name}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(table) == _get_column_types(expected)
    assert table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(table), _sorted_rows(expected), strict=True
    ):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            column.name,
            (
                f"list of {column.type.value_type}"
                if pa.types.is_list(column.type)
                else str(column.type)
            ),
        )
        for column in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        column.name
        for column in table.schema
        if column.type != pa.float64() and not pa.types.is_list(column.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return actual == expected or (
            len(actual) == len(expected) and all(map(_is_close, actual, expected))
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
