"""Run the full planning cycle for one run date. Each stage reads only the persisted output of upstream stages."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from sparecast.errors import ConfigurationError
from sparecast.frames import join_by_item
from sparecast.jobs import (
    baselines,
    clustering,
    eligibility,
    features,
    model_selection,
    replenishment,
)
from sparecast.operators.demand import from_matrix, month_column
from sparecast.plans import Planning
from sparecast.sources.snapshots import SnapshotStore

logger = logging.getLogger(__name__)

STAGES = (
    replenishment.STAGE,
    eligibility.STAGE,
    features.STAGE,
    clustering.STAGE,
    baselines.STAGE,
    model_selection.STAGE,
)


def run_cycle(
    planning: Planning, store: SnapshotStore, stop_after: str = STAGES[-1]
) -> list[str]:
    """Run the unfinished stages for the run date, up to and including `stop_after`, and return their names.

    A stage is finished only once all of its output is committed, so repeating the call after any interruption resumes
    from the first incomplete stage. Output is stale, and is rebuilt, if it was produced with different settings or if
    an upstream stage has been rerun since.
    """
    run_date = planning.calendar.run_date
    executed_stages = []
    for stage in STAGES[: _stage_index(stop_after) + 1]:
        if store.is_finished(stage, run_date) and store.load(
            stage, run_date
        ).basis == _stage_fingerprint(planning, store, stage):
            logger.info("Skipping finished stage %s", stage)
        else:
            run_stage(planning, store, stage)
            executed_stages.append(stage)
    return executed_stages


def run_stage(planning: Planning, store: SnapshotStore, stage: str) -> None:
    """Run one stage from the persisted output of its upstream stages, even if it has already finished."""
    settings = planning.settings
    calendar = planning.calendar
    store = replace(store, basis=_stage_fingerprint(planning, store, stage))
    logger.info("Running stage %s", stage)

    def read_upstream(
        upstream_stage: str, table: str, *required_columns: str
    ) -> DataFrame:
        return store.load(upstream_stage, calendar.run_date).table(
            table, ["item_id", *required_columns]
        )

    match stage:
        case replenishment.STAGE:
            replenishment.run_replenishment(planning, store)
        case eligibility.STAGE:
            eligibility.run_eligibility(
                read_upstream(replenishment.STAGE, "items"), store, settings
            )
        case features.STAGE:
            features.run_features(
                read_upstream(eligibility.STAGE, "eligible_items"), store, settings
            )
        case clustering.STAGE:
            history = read_upstream(eligibility.STAGE, "eligible_items", "series")
            clustering.run_clustering(
                read_upstream(features.STAGE, "features"), history, store, settings
            )
        case baselines.STAGE:
            baselines.run_baselines(
                read_upstream(clustering.STAGE, "labelled_history"), store, settings
            )
        case model_selection.STAGE:
            matrix = read_upstream(
                baselines.STAGE, "matrix", *map(month_column, calendar.months)
            )
            model_selection.run_model_selection(
                from_matrix(matrix, calendar.months), store, settings
            )


def load_cycle_result(store: SnapshotStore, run_date: date) -> DataFrame:
    """Load a finished cycle's results, one row per planned item. Only eligible items have a cluster and a model."""

    def read_columns(stage: str, table: str, *columns: str) -> DataFrame:
        return (
            store.load(stage, run_date)
            .table(table, ["item_id", *columns])
            .select("item_id", *columns)
        )

    return join_by_item(
        read_columns(replenishment.STAGE, "items", "decision", "order_qty"),
        read_columns(eligibility.STAGE, "decisions", "reason"),
        read_columns(clustering.STAGE, "clusters", "cluster"),
        read_columns(model_selection.STAGE, "winners", "model"),
    )


def _stage_fingerprint(planning: Planning, store: SnapshotStore, stage: str) -> str:
    """Return a fingerprint of a stage's current inputs: the settings and the upstream snapshot versions."""
    versions = [
        store.load(upstream, planning.calendar.run_date).folder.name
        for upstream in STAGES[: _stage_index(stage)]
    ]
    return f"{planning.settings!r} after {versions}"


def _stage_index(stage: str) -> int:
    if stage not in STAGES:
        raise ConfigurationError(
            f"There is no stage '{stage}', only {', '.join(STAGES)}"
        )
    return STAGES.index(stage)
