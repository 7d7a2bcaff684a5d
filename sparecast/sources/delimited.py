"""Read and write semicolon-delimited UTF-8 CSV files for use with spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Stays within the worksheet row limit and keeps reads parallel, since multiline CSV files are not splittable.
_ROWS_PER_FILE = 1_000_000


def write_delimited(df: DataFrame, location: str, order_by: Sequence[str] = ()) -> None:
    """Write a directory of CSV files, sorted by `order_by` across files in name order. Fail if the path exists.

    Every file starts with a header and a byte-order mark, so that spreadsheets detect UTF-8.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    first_column, *other_columns = df.columns
    with_bom_df = sorted_df.toDF(_BYTE_ORDER_MARK + first_column, *other_columns)
    with_bom_df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(location)


def read_delimited(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files with or without a byte-order mark. Empty fields become null.

    The schema is explicit, never inferred, so a code such as `007` stays a string. The read fails if the header
    does not match the schema or a value cannot be parsed as its type.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(location)


def read_sheet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read one manually maintained CSV file with every `schema` column except `row_no`, and add a 1-based `row_no`."""
    file_schema = StructType([field for field in schema if field.name != "row_no"])
    df = read_delimited(spark, location, file_schema)
    return df.withColumn("row_no", monotonically_increasing_id() + 1).select(
        *schema.names
    )
