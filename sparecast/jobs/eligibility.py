"""Stage 2: select the items that are eligible for forecasting and persist them for downstream stages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparecast.config import Settings
from sparecast.guards import require_columns
from sparecast.operators.demand import to_panel
from sparecast.operators.eligibility import ELIGIBILITY_COLUMNS, with_eligibility
from sparecast.operators.master import get_attribute_columns
from sparecast.operators.profiling import compute_class_distribution
from sparecast.scratch import materialize
from sparecast.sources.snapshots import Snapshot, SnapshotStore

STAGE = "eligibility"

_REQUIRED_COLUMNS = ("item_id", "on_hand", "units_24m", "series")
_PASSTHROUGH_COLUMNS = ("net_invoices", "customers")


def run_eligibility(
    history: DataFrame, store: SnapshotStore, settings: Settings
) -> Snapshot:
    """Apply the eligibility rules to the planned items' history.

    Writes `decisions` for all items, counts per reason (`reasons`), `eligible_items` and `eligible_demand`.
    """
    settings.calendar.require_full_window()
    require_columns(history, _REQUIRED_COLUMNS, "history")
    projected = history.select(
        *_REQUIRED_COLUMNS,
        *get_attribute_columns(history),
        *[name for name in _PASSTHROUGH_COLUMNS if name in history.columns],
    )
    decisions = materialize(with_eligibility(projected, settings.eligibility))
    eligible = decisions.where("eligible")
    return store.save(
        STAGE,
        settings.calendar.run_date,
        decisions=decisions.select(*ELIGIBILITY_COLUMNS),
        reasons=compute_class_distribution(decisions, ["reason"]),
        eligible_items=eligible,
        eligible_demand=to_panel(eligible, settings.calendar.months),
    )
