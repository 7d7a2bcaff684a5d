"""Additional forecast backtests: model drift, stock impact, and model selection that accounts for both."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparecast.operators import balanced_choice, evaluation, intermittent
from sparecast.operators.demand import clip_negative_demand
from sparecast.operators.seasonal import seasonal_backtest
from sparecast.operators.stock_impact import aggregate_impact_by_model, stock_impact
from sparecast.periods import HoldoutSplit
from sparecast.plans import Planning
from sparecast.scratch import materialize
from sparecast.sources.snapshots import Snapshot, SnapshotStore


def run_walk_forward(planning: Planning, store: SnapshotStore) -> Snapshot:
    """Run walk-forward validation on forecastable items, refitting all models before each test month.

    The train/test split uses the `train_fraction` setting, or 0.8 if it is unset. Writes
    `forecasts` with tracking signals and per-model `scores`.
    """
    settings = planning.settings
    split = (
        HoldoutSplit.by_fraction(settings.calendar.months)
        if settings.train_fraction is None
        else settings.split
    )
    writer = store.begin("walk_forward", settings.calendar.run_date)
    forecasts = evaluation.with_tracking_signal(
        intermittent.walk_forward(_get_forecastable_history(planning), split)
    )
    writer.write(
        scores=evaluation.score_monthly_forecasts(writer.keep("forecasts", forecasts))
    )
    return writer.commit()


def run_stock_impact(planning: Planning, store: SnapshotStore) -> Snapshot:
    """Write the stock `impact` per model and forecastable item, and per-model `totals` with accuracy metrics."""
    split = planning.settings.split
    backtest = materialize(
        intermittent.run_holdout_backtest(
            _get_forecastable_history(planning), split, keep=["last_purchase_price"]
        )
    )
    writer = store.begin("stock_impact", planning.calendar.run_date)
    impact = writer.keep("impact", stock_impact(backtest, planning.settings.policy))
    scores = evaluation.score_monthly_forecasts(
        evaluation.explode_backtest(backtest, split.test_months)
    )
    writer.write(totals=aggregate_impact_by_model(impact).join(scores, "model"))
    return writer.commit()


def run_balanced_selection(planning: Planning, store: SnapshotStore) -> Snapshot:
    """Cluster the forecastable items and select a model per cluster based on accuracy, bias and stock impact.

    Writes `scores` (model metrics and ranks per cluster) and `selection` (the selected model for each item).
    """
    split = planning.settings.split
    clustered, _ = planning.clustered_items(["series"])
    backtest = intermittent.run_holdout_backtest(
        clip_negative_demand(clustered), split, keep=["cluster"]
    )
    item_metrics = materialize(
        balanced_choice.compute_item_metrics(backtest, "cluster")
    )
    writer = store.begin("balanced_selection", planning.calendar.run_date)
    scores = writer.keep(
        "scores", balanced_choice.balanced_scores(item_metrics, "cluster")
    )
    writer.write(
        selection=balanced_choice.select_balanced_model(item_metrics, scores, "cluster")
    )
    return writer.commit()


def run_seasonal_backtest(planning: Planning, store: SnapshotStore) -> Snapshot:
    """Backtest both seasonal models on every catalogue item, and write holdout `forecasts` and per-model `scores`.

    Fails if the training period is shorter than 24 months.
    """
    split = planning.settings.split
    backtest = seasonal_backtest(
        clip_negative_demand(planning.catalogue_history()), split
    )
    monthly = evaluation.explode_backtest(backtest, split.test_months, keep=["alpha"])
    writer = store.begin("seasonal_backtest", planning.calendar.run_date)
    forecasts = writer.keep(
        "forecasts",
        monthly.select("item_id", "model", "month", "actual", "forecast", "alpha"),
    )
    writer.write(scores=evaluation.score_monthly_forecasts(forecasts))
    return writer.commit()


def _get_forecastable_history(planning: Planning) -> DataFrame:
    return clip_negative_demand(planning.forecastable())
