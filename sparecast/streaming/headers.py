"""Track document header changes alongside a stream of document lines.

Lines are append-only, but a header may arrive after its lines, change date, or be cancelled months later. A stream
therefore logs active headers with a `weight` of 1, and retracts them with -1 when they change or become inactive. Each
table derived from lines and headers records its offsets: the last line `batch` and header `revision` it has processed.
It can then resume from those offsets after an interruption, so no multi-table transaction is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sparecast.operators.changes import compute_net_changes
from sparecast.operators.ledger import filter_by_id_ranges
from sparecast.scratch import materialize
from sparecast.sources.tables import CommitMetadata, StoredTable

IdRanges = Mapping[str, tuple[int, int]]

DOCUMENT_KEY = ["doc_type", "doc_id"]

_INITIAL_OFFSETS = {"batch": -1, "revision": -1}


def get_offsets(notes: CommitMetadata) -> CommitMetadata:
    return {
        name: notes.get(name, initial_offset)
        for name, initial_offset in _INITIAL_OFFSETS.items()
    }


def merge_id_ranges(left: IdRanges, right: IdRanges) -> IdRanges:
    """Return the smallest ID range that covers both inputs for each document type."""
    bounds_by_type = {
        doc_type: (*left.get(doc_type, ()), *right.get(doc_type, ()))
        for doc_type in sorted({*left, *right})
    }
    return {doc_type: (min(ids), max(ids)) for doc_type, ids in bounds_by_type.items()}


def log_headers(log: StoredTable, standing: DataFrame, ids: IdRanges) -> None:
    """Diff the active headers (`standing`) against the log within `ids`, and append any changes as a new revision."""
    standing = filter_by_id_ranges(standing, ids)
    changes_df = standing.withColumn("weight", lit(1))
    if log.exists():
        changes_df = materialize(
            compute_net_changes(
                standing,
                filter_by_id_ranges(log.read(), ids).drop("revision"),
                "doc_id",
            )
        )
        if changes_df.isEmpty():
            return
    revision = get_offsets(log.notes())["revision"] + 1
    append_to_log(
        log,
        changes_df.selectExpr("*", f"{revision}L AS revision"),
        {"revision": revision},
    )


def append_to_log(
    log: StoredTable,
    rows: DataFrame,
    notes: CommitMetadata,
    key: Sequence[str] = tuple(DOCUMENT_KEY),
) -> None:
    """Append rows and compact the log if it is fragmented, sorting by `key` to keep data skipping effective."""
    log.append(rows, notes)
    if log.is_fragmented():
        log.compact(lambda df: df.orderBy(*key))
