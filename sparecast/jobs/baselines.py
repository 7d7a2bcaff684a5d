"""Stage 5: backtest the baseline models and select the best for each cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparecast.config import Settings
from sparecast.guards import require_columns
from sparecast.operators import demand, evaluation
from sparecast.operators.baselines import baseline_backtest
from sparecast.operators.master import get_attribute_columns
from sparecast.scratch import materialize
from sparecast.sources.snapshots import Snapshot, SnapshotStore

STAGE = "baselines"


def run_baselines(
    labelled_history: DataFrame, store: SnapshotStore, settings: Settings
) -> Snapshot:
    """Backtest both baseline model families on the stored history of clustered items.

    Writes the per-item `selection`, the demand `matrix` with its `matrix_dates`, and the reports `scores`,
    `largest_errors`, `negative_months` and `incomplete_series`.
    """
    split = settings.split
    require_columns(
        labelled_history,
        ["item_id", "series", "cluster", "demand_type"],
        "labelled_history",
    )
    attribute_cols = [
        *get_attribute_columns(labelled_history),
        "cluster",
        "demand_type",
    ]
    history = demand.clip_negative_demand(labelled_history)
    backtest = baseline_backtest(history, split, keep=["cluster"])
    totals = materialize(
        evaluation.with_horizon_totals(backtest).drop("actual", "forecast", "direction")
    )
    selection = evaluation.select_best_group_model(totals, "cluster")
    return store.save(
        STAGE,
        settings.calendar.run_date,
        selection=selection.select(
            "item_id",
            "family",
            "cluster",
            "model",
            "cluster_wape",
            "actual_total",
            "forecast_total",
        ),
        matrix=demand.to_matrix(history, split.months, keep=attribute_cols),
        matrix_dates=demand.build_matrix_dates(store.spark, split.months),
        scores=evaluation.build_leaderboard(totals, "cluster"),
        largest_errors=evaluation.get_largest_errors(totals).join(
            labelled_history.select("item_id", *attribute_cols), "item_id"
        ),
        negative_months=demand.audit_negative_demand(labelled_history, split.months),
        incomplete_series=demand.series_completeness(
            labelled_history, len(split.months)
        ).where("incomplete"),
    )
