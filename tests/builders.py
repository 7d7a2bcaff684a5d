"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sparecast.frames import create_local_df
from sparecast.periods import HoldoutSplit, month_end
from sparecast.sources.schemas import AMOUNT, INPUT_SCHEMAS

_COLUMN_DEFAULTS = {
    "erp_documents": {
        "doc_type": "sales_invoice",
        "doc_num": 1,
        "doc_date": date(2026, 1, 15),
        "cancelled": "N",
    },
    "erp_lines": {"doc_type": "sales_invoice", "line_no": 0, "item_id": "a"},
    "articles": {
        "sellable": "Y",
        "purchasable": "Y",
        "inventoried": "Y",
        "is_valid": "Y",
        "frozen": "N",
    },
}


def build_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an input table from partial rows, filling omitted columns with defaults or nulls."""
    schema = INPUT_SCHEMAS[name]

    def cast_value(column: str, value: object) -> object:
        return (
            Decimal(str(value))
            if value is not None and schema[column].dataType == AMOUNT
            else value
        )

    records = [
        _COLUMN_DEFAULTS.get(name, {})
        | {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all declared input tables to a directory. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def history(spark: SparkSession, series: dict[str, Sequence[float]]) -> DataFrame:
    rows = [
        (item_id, [float(qty) for qty in quantities])
        for item_id, quantities in series.items()
    ]
    return create_local_df(spark, rows, "item_id string, series array<double>")


def points(spark: SparkSession, matrix: np.ndarray, **labels: Sequence) -> DataFrame:
    """Build a DataFrame of items `i00000`, `i00001`, ... with one feature `x0`, `x1`, ... per matrix column."""
    features = {
        f"x{axis}": values.astype(float) for axis, values in enumerate(matrix.T)
    }
    item_ids = pa.array([f"i{index:05d}" for index in range(len(matrix))], pa.string())
    return spark.createDataFrame(pa.table({"item_id": item_ids, **features, **labels}))


def split(months: int, horizon: int) -> HoldoutSplit:
    return HoldoutSplit(
        tuple(month_end(date(2024, 1, 1), offset) for offset in range(months)), horizon
    )


def collect_by_key(df: DataFrame, *key: str) -> dict[object, Row]:
    """Collect rows into a dict by the given unique key, which defaults to `item_id`."""
    key = key or ("item_id",)
    rows = df.collect()
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not a key"
    return rows_by_key


def collect_column_by_key(df: DataFrame, column: str, key: str = "item_id") -> dict:
    return {
        key_value: row[column] for key_value, row in collect_by_key(df, key).items()
    }


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
