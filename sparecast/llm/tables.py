"""Input tables for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparecast.guards import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, raising an error if a required column is missing."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(table, REQUIRED_COLUMNS[name], name)
    return table
