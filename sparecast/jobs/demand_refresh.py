"""Incrementally refresh a stored demand table without recomputing the full history.

Documents can arrive late or be cancelled long after they were loaded, so a journal records each document's contribution
to each load. A refresh diffs the currently posted headers against the journal and appends signed entries: the lines of
new documents, and reversals of the earlier entries of documents that are no longer posted. Only then are the entries
merged into the monthly totals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    last_day,
    lit,
    when,
)

from sparecast.errors import ConfigurationError
from sparecast.frames import broadcast_if_small, union_all
from sparecast.functions.numbers import quantity_sum
from sparecast.operators.changes import compute_net_changes
from sparecast.operators.ledger import (
    SALES,
    get_id_ranges,
    filter_posted_documents,
    filter_by_id_ranges,
)
from sparecast.periods import Calendar
from sparecast.plans import Planning
from sparecast.scratch import materialize
from sparecast.sources.tables import CommitMetadata, StoredTable

# The date is part of the key, so a document whose date changes is retracted and reinserted.
DOCUMENT_KEY = ["doc_type", "doc_id", "doc_date"]
_MOVEMENT_COLUMNS = ("added_qty", "retracted_qty", "qty")


class DemandTable:
    """Demand `totals` per item and month, and the `journal` of entries they are aggregated from.

    Each entry has a `load` number, a document key, an `item_id`, and a `qty` and `line_count` that are negated for
    retractions. Each document also has a header entry with a null `item_id`.
    `reviewed` stores the line checksums from the last `line_review` run.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.totals = StoredTable(spark, f"{location}/totals", month_column="month")
        self.journal = StoredTable(spark, f"{location}/journal")
        self.reviewed = StoredTable(spark, f"{location}/reviewed")

    def read(self) -> DataFrame:
        """Return the net `qty` and `line_count` for each item and month that has ever had a line.

        `qty` is `first_qty` (from the initial load, null if it had no matching line) plus the `added_qty` minus the
        `retracted_qty` of later loads. A row is `revised` if more than one load affected it.
        """
        return self.totals.read().selectExpr(
            "* EXCEPT (first_load, last_load)", "last_load > first_load AS revised"
        )

    def as_of(self, load_id: int) -> DataFrame:
        """Return the point-in-time `qty` and `line_count` of each item and month that had lines after a given load."""
        return (
            self.journal.read()
            .where(isnotnull("item_id") & (col("load") <= load_id))
            .groupBy("item_id", last_day("doc_date").alias("month"))
            .agg(
                quantity_sum("qty").alias("qty"),
                F.sum("line_count").alias("line_count"),
            )
            .where("line_count > 0")
        )

    def notes(self) -> CommitMetadata:
        """Return the commit metadata of the totals: the dates and the number of the last applied load."""
        return self.totals.notes()

    def retractions(self) -> DataFrame:
        """Return the documents retracted by each `load`, with their number of `items`, line count and net quantity."""
        return (
            self.journal.read()
            .where("line_count < 0")
            .groupBy("load", *DOCUMENT_KEY)
            .agg(
                count("item_id").alias("items"),
                expr("-sum(if(item_id IS NULL, 0, line_count)) AS line_count"),
                quantity_sum(-col("qty")).alias("retracted_qty"),
                expr("bool_or(item_id IS NULL) AS with_header"),
            )
            .where("with_header")
            .drop("with_header")
        )

    def corrections(self) -> DataFrame:
        """Return the document items corrected by each review `load`, with old and new net quantity and line count.

        `change` is 'added' if the document had no line for the item, 'removed' if it has none now, otherwise 'edited'.
        """
        entries = self.journal.read()
        load_document_key = ["load", *DOCUMENT_KEY]
        change_expr = "CASE WHEN old_line_count = 0 THEN 'added' WHEN line_count = 0 THEN 'removed' ELSE 'edited' END"
        return (
            entries.where("load > 1")
            .join(entries.where("item_id IS NULL"), load_document_key, "left_anti")
            .groupBy(*load_document_key, "item_id")
            .agg(
                quantity_sum(expr("if(line_count < 0, -qty, 0)")).alias("old_qty"),
                quantity_sum(expr("if(line_count > 0, qty, 0)")).alias("qty"),
                expr("sum(greatest(-line_count, 0)) AS old_line_count"),
                expr("sum(greatest(line_count, 0)) AS line_count"),
            )
            .withColumn("change", expr(change_expr))
        )


def build_calendar_metadata(calendar: Calendar, table: StoredTable) -> CommitMetadata:
    """Build the date metadata for a demand table. Raise if the history start changed or the run date moved backward."""
    dates = {
        "history_start": calendar.history_start.isoformat(),
        "run_date": calendar.run_date.isoformat(),
    }
    stored = dates | table.notes()
    if (
        stored["history_start"] != dates["history_start"]
        or stored["run_date"] > dates["run_date"]
    ):
        raise ConfigurationError(
            f"The stored demand covers {stored['history_start']} to {stored['run_date']}. "
            "Keep that start and do not go back, or choose another output"
        )
    return dates


def refresh_demand(
    planning: Planning, table: DemandTable, entered_through: date | None = None
) -> bool:
    """Incrementally update the table to match a full load of the sales documents entered through `entered_through`.

    This watermark defaults to the latest entry date and never moves backward. Documents without an entry date always
    count as entered. `planning` must contain all headers since the start of history, because a missing header is
    retracted as if cancelled. Lines are read once, for new documents only; `line_review.review_lines` detects lines
    that arrive late or change afterwards.

    A failed refresh leaves the totals unchanged, and the next refresh completes it. Returns whether a load or later
    dates were committed to the totals, so a repeated call returns False.
    """
    documents = planning.documents
    calendar = planning.calendar
    last_metadata = table.journal.notes()
    metadata = (
        {"load": 0} | last_metadata | build_calendar_metadata(calendar, table.journal)
    )
    entered_through = (
        entered_through or documents.agg(F.max("created_date")).first()[0] or date.min
    )
    metadata["entered_through"] = max(
        entered_through.isoformat(), last_metadata.get("entered_through", "")
    )

    watermark_filter = (
        f"created_date IS NULL OR created_date <= DATE '{metadata['entered_through']}'"
    )
    posted = filter_posted_documents(
        documents.where(watermark_filter),
        SALES,
        calendar.history_start,
        calendar.run_date,
    )
    changes = materialize(
        _find_changed_headers(posted.select(DOCUMENT_KEY), table.journal)
    )
    if last_metadata and changes.isEmpty():
        table.journal.annotate(metadata)
    else:
        metadata["load"] += 1
        entries = _build_journal_entries(changes, planning.lines, table.journal)
        table.journal.append(
            entries.withColumn("load", lit(metadata["load"])).sortWithinPartitions(
                DOCUMENT_KEY
            ),
            metadata,
        )
    if table.journal.is_fragmented():
        # Separate header entries from item entries and sort both by id, so that a refresh can skip most files.
        table.journal.compact(lambda df: df.orderBy(isnull("item_id"), *DOCUMENT_KEY))
    return post_entries(table)


def _find_changed_headers(posted_headers: DataFrame, journal: StoredTable) -> DataFrame:
    if not journal.exists():
        return posted_headers.withColumn("weight", lit(1))
    journal_headers = (
        journal.read()
        .where("item_id IS NULL")
        .selectExpr(*DOCUMENT_KEY, "line_count AS weight")
    )
    return compute_net_changes(posted_headers, journal_headers, "doc_id")


def _build_journal_entries(
    changes: DataFrame, lines: DataFrame, journal: StoredTable
) -> DataFrame:
    """Build the entries for changed headers. Retractions come from the journal, regardless of the current ERP data."""

    def join_to_headers(
        headers: DataFrame, df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        candidates = filter_by_id_ranges(df, get_id_ranges(headers, SALES)).where(
            "item_id IS NOT NULL"
        )
        return candidates.join(broadcast_if_small(headers), join_keys)

    parts = [
        build_line_entries(
            join_to_headers(changes.where("weight > 0"), lines, ["doc_type", "doc_id"])
        )
    ]
    if journal.exists():
        retracted = join_to_headers(
            changes.where("weight < 0"), journal.read(), DOCUMENT_KEY
        )
        parts.append(
            retracted.selectExpr(
                *DOCUMENT_KEY, "item_id", "-qty AS qty", "-line_count AS line_count"
            )
        )
    item_entries = aggregate_item_entries(union_all(parts))
    return item_entries.unionByName(
        changes.withColumnRenamed("weight", "line_count"), allowMissingColumns=True
    )


def build_line_entries(dated_lines: DataFrame) -> DataFrame:
    """Build one entry per sales line, negating credit note quantities. The input must include `doc_date`."""
    signed_qty = f"double(if(doc_type = '{SALES.invoice}', qty, -qty)) AS qty"
    return dated_lines.selectExpr(
        *DOCUMENT_KEY, "item_id", signed_qty, "1L AS line_count"
    )


def aggregate_item_entries(entries: DataFrame) -> DataFrame:
    """Sum entries by document and item, dropping groups whose net line count is zero."""
    aggregations = quantity_sum("qty").alias("qty"), F.sum("line_count").alias(
        "line_count"
    )
    return (
        entries.groupBy(*DOCUMENT_KEY, "item_id")
        .agg(*aggregations)
        .where("line_count <> 0")
    )


def post_entries(table: DemandTable) -> bool:
    """Merge pending journal entries into the totals, writing the journal's metadata in the same commit."""
    totals_metadata = table.totals.notes()
    journal_metadata = table.journal.notes()
    if totals_metadata.get("load") == journal_metadata["load"]:
        table.totals.annotate(journal_metadata)
        return totals_metadata != journal_metadata
    pending = table.journal.read().where(
        f"load > {totals_metadata.get('load', 0)} AND item_id IS NOT NULL"
    )
    movements = pending.selectExpr(
        "item_id",
        "last_day(doc_date) AS month",
        "if(load = 1, qty, NULL) AS first_qty",
        "if(load > 1 AND line_count > 0, qty, 0) AS added_qty",
        "if(line_count < 0, -qty, 0) AS retracted_qty",
        "qty",
        "line_count",
        "load AS first_load",
        "load AS last_load",
    )
    deltas = materialize(_aggregate_movements(movements))
    table.totals.merge(
        deltas,
        lambda existing: _aggregate_movements(existing.unionByName(deltas)),
        journal_metadata,
    )
    return True


def _aggregate_movements(movements: DataFrame) -> DataFrame:
    return movements.groupBy("item_id", "month").agg(
        when(count("first_qty") > 0, quantity_sum("first_qty")).alias("first_qty"),
        *[quantity_sum(name).alias(name) for name in _MOVEMENT_COLUMNS],
        F.sum("line_count").alias("line_count"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
