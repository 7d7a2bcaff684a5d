"""Change detection between a table's current snapshot and a change log of previously ingested rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, xxhash64

from sparecast.frames import broadcast_if_small

_IDS_PER_BLOCK = 4096


def with_block_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a `block` column identifying the range of consecutive ids that each row falls into."""
    return rows.withColumn("block", expr(f"{id_column} div {_IDS_PER_BLOCK}"))


def compute_block_checksums(
    rows: DataFrame, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and a 64-bit `checksum` of all columns per group and `block`. Rows must be distinct."""
    checksum = bit_xor(xxhash64(*rows.columns)).alias("checksum")
    return (
        with_block_id(rows, id_column)
        .groupBy(*by, "block")
        .agg(count("*").alias("row_count"), checksum)
    )


def compute_net_changes(
    snapshot: DataFrame, change_log: DataFrame, id_column: str
) -> DataFrame:
    """Return the changes that sync `change_log` with `snapshot`: `weight` 1 for inserts and -1 for deletes.

    `change_log` has the columns of `snapshot` plus `weight`, so it can be the union of earlier results. An update to
    any column produces both a delete and an insert.

    Most rows are unchanged, so shuffling them is avoided: both sides are first aggregated map-side to a count and a
    64-bit checksum per block of ids, and only blocks where these differ are compared row by row.
    """
    signed_rows = snapshot.withColumn("weight", lit(1)).unionByName(
        change_log.withColumn("weight", -col("weight"))
    )
    rows_with_block = with_block_id(signed_rows, id_column)
    changed_blocks = (
        rows_with_block.groupBy("block")
        .agg(
            F.sum("weight").alias("surplus"),
            bit_xor(xxhash64(*snapshot.columns)).alias("checksum"),
        )
        .where("surplus <> 0 OR checksum <> 0")
    )
    return (
        rows_with_block.join(
            broadcast_if_small(changed_blocks.select("block")), "block", "left_semi"
        )
        .groupBy(*snapshot.columns)
        .agg(F.sum("weight").cast("int").alias("weight"))
        .where("weight <> 0")
    )
