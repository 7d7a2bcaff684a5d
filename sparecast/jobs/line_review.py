"""Reconcile a stored demand table with documents whose lines changed after they were loaded.

A refresh tracks headers and reads each document's lines only once, but a line can arrive after its header, change
quantity or item, or be deleted. A review detects these changes without rejoining the full history: it aggregates all
sales lines map-side into one checksum per block of ids, then compares lines with the journal only in blocks that have
a changed checksum or were loaded since the last review. Differences are appended as a new load of signed entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from sparecast.frames import broadcast_if_small
from sparecast.jobs.demand_refresh import (
    DOCUMENT_KEY,
    DemandTable,
    aggregate_item_entries,
    build_line_entries,
    post_entries,
)
from sparecast.operators.changes import compute_block_checksums, with_block_id
from sparecast.operators.ledger import SALES, get_id_ranges, filter_by_id_ranges
from sparecast.scratch import materialize

_BLOCK_KEY = ["doc_type", "block"]
_LINE_COLUMNS = ["doc_type", "doc_id", "line_no", "item_id", "qty"]


def review_lines(lines: DataFrame, table: DemandTable) -> int:
    """Reconcile the journal entries of every active document in the table with its current `lines`.

    `lines` must be a full ERP extract, because missing lines are retracted. Headers stay as of the last refresh.
    The first review compares all documents; later reviews do one scan and compare only the changed blocks.

    A failed review leaves the totals unchanged, and the next review or refresh completes it. Returns the number of
    corrected (document, item) pairs, so a repeated call returns 0. `DemandTable.corrections` lists them.
    """
    journal = table.journal.read()
    metadata = table.journal.notes()
    sales_lines = lines.where(
        col("doc_type").isin(*SALES) & isnotnull("item_id")
    ).select(_LINE_COLUMNS)
    checksums = materialize(
        compute_block_checksums(sales_lines, "doc_id", by=["doc_type"])
    )
    blocks = broadcast_if_small(blocks_in_doubt(checksums, table))
    mismatches = materialize(
        _find_mismatched_items(
            _filter_to_blocks(sales_lines, blocks), _filter_to_blocks(journal, blocks)
        )
    )

    if correction_count := mismatches.count():
        metadata["load"] += 1
        entries = _build_correction_entries(mismatches).withColumn(
            "load", lit(metadata["load"])
        )
        table.journal.append(entries.sortWithinPartitions(DOCUMENT_KEY), metadata)
    post_entries(table)
    # Commit the checksums last, so that the same blocks are rechecked after a failure.
    if not blocks.isEmpty():
        table.reviewed.replace(checksums, {"load": metadata["load"]})
    return correction_count


def blocks_in_doubt(checksums: DataFrame, table: DemandTable) -> DataFrame:
    """Return the blocks (`doc_type`, `block`) whose lines or journal entries have changed since the last review."""
    new_entries = table.journal.read().where(
        col("load") > table.reviewed.notes().get("load", 0)
    )
    blocks = with_block_id(new_entries, "doc_id").select(_BLOCK_KEY)
    if table.reviewed.exists():
        checksum_counts = (
            checksums.unionByName(table.reviewed.read())
            .groupBy(checksums.columns)
            .count()
        )
        blocks = blocks.unionByName(
            checksum_counts.where("count = 1").select(_BLOCK_KEY)
        )
    return blocks.distinct()


def _filter_to_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    return (
        with_block_id(rows, "doc_id")
        .join(blocks, _BLOCK_KEY, "left_semi")
        .drop("block")
    )


def _find_mismatched_items(lines: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the items of active documents whose `qty` or `line_count` differs from `old_qty` or `old_line_count`."""
    headers = (
        journal.where("item_id IS NULL")
        .groupBy(DOCUMENT_KEY)
        .agg(F.sum("line_count").alias("weight"))
    )
    active_docs = broadcast_if_small(headers.where("weight > 0").drop("weight"))
    dated_lines = filter_by_id_ranges(lines, get_id_ranges(active_docs, SALES)).join(
        active_docs, ["doc_type", "doc_id"]
    )
    journal_totals = aggregate_item_entries(
        journal.where("item_id IS NOT NULL")
    ).withColumnsRenamed({"qty": "old_qty", "line_count": "old_line_count"})
    return (
        aggregate_item_entries(build_line_entries(dated_lines))
        .join(journal_totals, [*DOCUMENT_KEY, "item_id"], "full")
        .where("NOT (qty <=> old_qty AND line_count <=> old_line_count)")
    )


def _build_correction_entries(mismatches: DataFrame) -> DataFrame:
    """Emit a full reversal of the old values and an entry for the new ones, so that the journal records both."""
    stack_expr = (
        "stack(2, -old_qty, -old_line_count, qty, line_count) AS (qty, line_count)"
    )
    return mismatches.selectExpr(*DOCUMENT_KEY, "item_id", stack_expr).where(
        "line_count IS NOT NULL"
    )
