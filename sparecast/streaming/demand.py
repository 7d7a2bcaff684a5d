"""Net units per item and month, updated as document lines arrive and their headers change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, when
from pyspark.sql.streaming import StreamingQuery

from sparecast.functions.numbers import quantity_sum
from sparecast.jobs.demand_refresh import build_calendar_metadata
from sparecast.plans import Planning
from sparecast.sources.tables import StoredTable
from sparecast.streaming.batches import StreamOptions, for_each_batch
from sparecast.streaming.sales import SalesLog


class DemandLog:
    """Demand per item and month, stored as deltas (`changes`) derived from the `sales` log and aggregated on read.

    A change dated after the run date stores its date in `due`, and is included once the run date reaches it.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.sales = SalesLog(spark, f"{location}/sales")
        self.changes = StoredTable(spark, f"{location}/changes")

    def read(self) -> DataFrame:
        """Return `qty` and `line_count` per item and month, as of the run date the stream was last started with."""
        return _aggregate_changes(
            self._with_due_reached(self.changes.read()).where("due IS NULL")
        ).where("line_count > 0")

    def compact(self) -> None:
        """Aggregate the stored changes to keep reads fast."""
        self.changes.compact(
            lambda changes_df: _aggregate_changes(
                self._with_due_reached(changes_df), "due"
            )
        )

    def _with_due_reached(self, changes_df: DataFrame) -> DataFrame:
        run_date = date.fromisoformat(self.changes.notes()["run_date"])
        return changes_df.withColumn("due", when(col("due") > run_date, col("due")))


def start_monthly_demand(
    lines: DataFrame, planning: Planning, log: DemandLog, options: StreamOptions
) -> StreamingQuery:
    """Start a streaming query that keeps `log` in sync with the demand from all received lines of active documents.

    Lines are counted once their header is found, and retracted once its cancellation is detected. The run date
    may advance between restarts, but must not move backwards.
    """
    calendar = planning.calendar
    sales_log = log.sales
    changes_table = log.changes
    options.require_own(sales_log.lines)
    calendar_metadata = build_calendar_metadata(calendar, changes_table)
    changes_table.annotate(calendar_metadata)

    def apply_pending_changes() -> None:
        if sales_log.is_ahead_of(changes_table):
            movements_df = sales_log.movements(changes_table.notes()).where(
                col("doc_date") >= calendar.history_start
            )
            changes_df = movements_df.select(
                "item_id",
                last_day("doc_date").alias("month"),
                when(col("doc_date") > calendar.run_date, col("doc_date")).alias("due"),
                col("net_qty").alias("qty"),
                "line_count",
            )
            changes_table.append(
                _aggregate_changes(changes_df, "due"),
                sales_log.position() | calendar_metadata,
            )
        if changes_table.is_fragmented():
            log.compact()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_log.take_batch(batch_df, batch_id, planning.erp, options)
        apply_pending_changes()

    sales_log.review(planning.erp)
    apply_pending_changes()
    return for_each_batch(lines, process_batch, options)


def _aggregate_changes(changes_df: DataFrame, *extra_group_columns: str) -> DataFrame:
    return changes_df.groupBy("item_id", "month", *extra_group_columns).agg(
        quantity_sum("qty").alias("qty"), F.sum("line_count").alias("line_count")
    )
