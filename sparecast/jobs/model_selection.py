"""Stage 6: backtest the intermittent-demand models on held-out months and select the best model for each item."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from sparecast.config import Settings
from sparecast.guards import require_columns
from sparecast.operators import evaluation
from sparecast.operators.demand import clip_negative_demand
from sparecast.operators.intermittent import run_holdout_backtest
from sparecast.scratch import materialize
from sparecast.sources.snapshots import Snapshot, SnapshotStore

STAGE = "model_selection"


def run_model_selection(
    history: DataFrame, store: SnapshotStore, settings: Settings
) -> Snapshot:
    """Backtest all models on every item in `history`.

    Writes each item's best model (`winners`), a `summary` per model, and all monthly `forecasts` with the actuals.
    """
    split = settings.split
    require_columns(history, ["item_id", "series"], "history")
    backtest = materialize(run_holdout_backtest(clip_negative_demand(history), split))
    draft = store.begin(STAGE, settings.calendar.run_date)
    draft.write(
        winners=evaluation.best_model_per_item(backtest),
        forecasts=evaluation.explode_backtest(backtest, split.test_months),
    )
    draft.write(
        summary=evaluation.winner_summary(draft.table("winners"), split.horizon)
    )
    return draft.commit()


def load_forecasts(
    store: SnapshotStore,
    run_date: date,
    item_ids: Sequence[str],
    models: Sequence[str] = (),
) -> DataFrame:
    """Load a run date's forecasts for the given items and models, in chronological order."""
    return evaluation.filter_forecasts(
        store.load(STAGE, run_date).table("forecasts"), item_ids, models
    )
