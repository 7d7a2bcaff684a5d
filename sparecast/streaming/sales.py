"""Streaming sales ledger, maintained incrementally as headers change.

The ledger is the join of a log of lines with a signed changelog of headers (see `headers`). The delta between two
offsets in those logs is therefore

    new lines x all headers + existing lines x new headers.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from sparecast.frames import broadcast_if_small, run_concurrently, union_all
from sparecast.operators.ledger import (
    SALES,
    get_id_ranges,
    filter_posted_documents,
    filter_by_id_ranges,
)
from sparecast.sources.erp import ErpSource
from sparecast.sources.tables import CommitMetadata, StoredTable
from sparecast.streaming.batches import StreamOptions, is_new_batch
from sparecast.streaming.headers import (
    DOCUMENT_KEY,
    IdRanges,
    append_to_log,
    log_headers,
    get_offsets,
    merge_id_ranges,
)


class SalesLog:
    """Logs of the sales `lines` ingested in each `batch` and the `headers` added or retracted in each `revision`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.lines = StoredTable(spark, f"{location}/lines")
        self.headers = StoredTable(spark, f"{location}/headers")

    def position(self) -> CommitMetadata:
        """Return the latest `batch` and `revision` offsets, for a table to commit after applying `movements`."""
        return get_offsets(self.lines.notes() | self.headers.notes())

    def is_ahead_of(self, table: StoredTable) -> bool:
        return self.lines.exists() and self.position() != get_offsets(table.notes())

    def take_batch(
        self, batch_df: DataFrame, batch_id: int, erp: ErpSource, options: StreamOptions
    ) -> None:
        """Append a batch's lines and reconcile the headers in its id ranges, or all headers if a review is due."""
        id_ranges = get_id_ranges(batch_df, SALES)
        all_id_ranges = merge_id_ranges(self.lines.notes().get("ids", {}), id_ranges)
        steps = [
            partial(
                self._take_headers,
                erp,
                all_id_ranges if options.is_review_due(batch_id) else id_ranges,
            )
        ]
        if is_new_batch(self.lines, batch_id):
            sales_lines = batch_df.where(
                col("doc_type").isin(*SALES) & isnotnull("item_id")
            ).selectExpr(
                *DOCUMENT_KEY,
                "item_id",
                f"if(doc_type = '{SALES.invoice}', qty, -qty) AS net_qty",
                f"{batch_id}L AS batch",
            )
            steps.append(
                partial(
                    append_to_log,
                    self.lines,
                    sales_lines,
                    options.notes(batch_id) | {"ids": all_id_ranges},
                )
            )
        run_concurrently(erp.spark, steps)

    def review(self, erp: ErpSource) -> None:
        """Reconcile the headers of all ingested lines. A header missing from the ERP is treated as cancelled."""
        if self.lines.exists():
            self._take_headers(erp, self.lines.notes()["ids"])

    def movements(self, start_offsets: CommitMetadata | None = None) -> DataFrame:
        """Return ledger changes after `start_offsets`: `item_id`, `doc_date`, and signed `net_qty` and `line_count`.

        Without offsets, the changes sum to the full ledger across all dates.
        """
        batch_id, revision = get_offsets(start_offsets or {}).values()
        lines = self.lines.read()
        headers = self.headers.read()
        if batch_id < 0:
            parts = [lines.join(headers, DOCUMENT_KEY)]
        else:
            new_lines = lines.where(f"batch > {batch_id}")
            new_headers = headers.where(f"revision > {revision}")
            existing_lines = filter_by_id_ranges(
                lines.where(f"batch <= {batch_id}"), get_id_ranges(new_headers, SALES)
            )
            parts = [
                new_lines.join(
                    filter_by_id_ranges(headers, get_id_ranges(new_lines, SALES)),
                    DOCUMENT_KEY,
                ),
                existing_lines.join(broadcast_if_small(new_headers), DOCUMENT_KEY),
            ]
        return union_all(parts).selectExpr(
            "item_id",
            "doc_date",
            "if(weight > 0, net_qty, -net_qty) AS net_qty",
            "weight AS line_count",
        )

    def _take_headers(self, erp: ErpSource, id_ranges: IdRanges) -> None:
        active_docs = filter_posted_documents(erp.table("erp_documents"), SALES)
        log_headers(
            self.headers, active_docs.select(*DOCUMENT_KEY, "doc_date"), id_ranges
        )
