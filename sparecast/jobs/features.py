"""Stage 3: compute demand features for the forecastable items and write the input table for clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparecast.config import CANDIDATE_FEATURES, Settings
from sparecast.guards import require_columns
from sparecast.operators.behaviour import BEHAVIOUR_CLASSES, with_behaviour_classes
from sparecast.operators.correlation import compute_feature_correlations
from sparecast.operators.features import (
    GROWTH_FEATURES,
    with_demand_features,
    with_growth_features,
)
from sparecast.operators.master import ITEM_ATTRIBUTES
from sparecast.operators.profiling import compute_class_distribution
from sparecast.scratch import materialize
from sparecast.sources.snapshots import Snapshot, SnapshotStore

STAGE = "features"

IDENTIFYING_COLUMNS = ("item_id", *ITEM_ATTRIBUTES, "eligible", "reason")


def run_features(
    eligible: DataFrame, store: SnapshotStore, settings: Settings
) -> Snapshot:
    """Derive demand features and behaviour classes from the eligible items' series.

    Writes the selected `features` with the `IDENTIFYING_COLUMNS`, `class_counts`, and the `correlated_pairs` among all
    candidate features.
    """
    selected = settings.clustering.features
    candidates = list(dict.fromkeys([*CANDIDATE_FEATURES, *selected]))
    item_features = with_behaviour_classes(
        _build_item_features(eligible, candidates, settings)
    )
    item_features = materialize(
        item_features.select(*IDENTIFYING_COLUMNS, *candidates, *BEHAVIOUR_CLASSES)
    )
    return store.save(
        STAGE,
        settings.calendar.run_date,
        features=item_features.select(*IDENTIFYING_COLUMNS, *selected),
        class_counts=compute_class_distribution(item_features, list(BEHAVIOUR_CLASSES)),
        correlated_pairs=compute_feature_correlations(item_features, candidates).where(
            "redundant"
        ),
    )


def run_demand_profiles(
    eligible: DataFrame, store: SnapshotStore, settings: Settings
) -> Snapshot:
    """Write `profiles`: this stage's `features` plus growth and seasonal peak, usable as clustering input."""
    selected = settings.clustering.features
    profiles = with_growth_features(
        _build_item_features(eligible, selected, settings), settings.calendar.run_date
    )
    profiles = profiles.select(*IDENTIFYING_COLUMNS, *selected, *GROWTH_FEATURES)
    return store.save("demand_profiles", settings.calendar.run_date, profiles=profiles)


def _build_item_features(
    eligible: DataFrame, required_features: Sequence[str], settings: Settings
) -> DataFrame:
    settings.calendar.require_full_window()
    require_columns(eligible, [*IDENTIFYING_COLUMNS, "series"], "eligible_items")
    item_features = with_demand_features(eligible)
    require_columns(item_features, required_features, "features")
    return item_features
