"""Urgent reorder alerts, updated as sales and returns arrive or are cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from sparecast.frames import broadcast_if_small
from sparecast.operators.policy import (
    URGENT_DECISIONS,
    with_purchase_decision,
    with_reorder_point,
)
from sparecast.operators.sales import sum_units_sold
from sparecast.plans import Planning
from sparecast.scratch import materialize
from sparecast.sources.tables import StoredTable
from sparecast.streaming.batches import StreamOptions, for_each_batch
from sparecast.streaming.sales import SalesLog

_STATIC_COLUMNS = (
    "item_id",
    "brand",
    "on_hand",
    "committed_qty",
    "on_order",
    "lead_days",
    "target_months",
)
_ALERT_COLUMNS = (
    "item_id",
    "brand",
    "available",
    "reorder_point",
    "order_qty",
    "decision",
)


class AlertLog:
    """The `sales` log for all dates and the log of purchase `decisions`, where the latest per item is current."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.sales = SalesLog(spark, f"{location}/sales")
        self.decisions = StoredTable(spark, f"{location}/decisions")

    def read(self) -> DataFrame:
        """Return the items whose latest purchase decision is urgent."""
        return (
            _get_latest_decisions(self.decisions.read())
            .where(col("decision").isin(*URGENT_DECISIONS))
            .select(*_ALERT_COLUMNS)
        )


def start_reorder_alerts(
    lines: DataFrame, planning: Planning, log: AlertLog, options: StreamOptions
) -> StreamingQuery:
    """Start a streaming query that updates the purchase decisions in `log`.

    On startup, all decisions are recomputed from the stored sales, since the run date, stock and policy may have changed.
    After that, each micro-batch writes decisions only for the items whose sales it adds or retracts.
    """
    policy = planning.settings.policy
    options.require_own(log.sales.lines)
    items_df = materialize(
        planning.with_buying_terms(planning.planned_items()).select(*_STATIC_COLUMNS)
    )

    def filter_to_window(sales_df: DataFrame) -> DataFrame:
        return sales_df.where(
            col("doc_date").between(*planning.calendar.window)
        ).select("item_id", "net_qty")

    def compute_decisions(quantities_df: DataFrame) -> DataFrame:
        item_sales_df = items_df.join(
            broadcast_if_small(sum_units_sold(quantities_df)), "item_id"
        )
        decisions_df = with_purchase_decision(
            with_reorder_point(item_sales_df, policy), policy
        )
        return decisions_df.selectExpr(
            *_ALERT_COLUMNS,
            "units_24m",
            f"{sum(log.sales.position().values())}L AS step",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.sales.take_batch(batch_df, batch_id, planning.erp, options)
        if not log.sales.is_ahead_of(log.decisions):
            return
        deltas_df = sum_units_sold(
            filter_to_window(log.sales.movements(log.decisions.notes()))
        )
        quantities_df = materialize(deltas_df.withColumnRenamed("units_24m", "net_qty"))
        if log.decisions.exists():
            changed_items_df = broadcast_if_small(
                quantities_df.select("item_id").distinct()
            )
            previous_df = _get_latest_decisions(
                log.decisions.read().join(changed_items_df, "item_id", "left_semi")
            )
            quantities_df = quantities_df.unionByName(
                previous_df.selectExpr("item_id", "units_24m AS net_qty")
            )
        log.decisions.append(compute_decisions(quantities_df), log.sales.position())
        if log.decisions.is_fragmented():
            log.decisions.compact(_get_latest_decisions)

    # The full recompute also recovers a batch that was interrupted after its sales were committed.
    if log.sales.lines.exists():
        log.sales.review(planning.erp)
        log.decisions.replace(
            compute_decisions(filter_to_window(log.sales.movements())),
            log.sales.position(),
        )
    return for_each_batch(lines, process_batch, options)


def _get_latest_decisions(decisions: DataFrame) -> DataFrame:
    return (
        decisions.groupBy("item_id")
        .agg(max_by(struct("*"), "step").alias("latest"))
        .select("latest.*")
    )
