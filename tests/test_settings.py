from datetime import date

import pytest

from sparecast.config import ClusterLabel, Settings
from sparecast.errors import ConfigurationError
from sparecast.periods import Calendar, HoldoutSplit, months_before

CALENDAR = Calendar(date(2026, 7, 18), date(2024, 1, 1))


def test_calendar_uses_month_end_dates():
    assert len(CALENDAR.months) == 31
    assert CALENDAR.months[1] == date(2024, 2, 29)
    assert CALENDAR.months[-1] == date(2026, 7, 31)
    assert CALENDAR.coming_months(6)[-1] == date(2027, 1, 31)
    assert CALENDAR.window_start == date(2024, 7, 18)


def test_months_before_clamps_leap_day_to_end_of_february():
    assert months_before(date(2028, 2, 29), 24) == date(2026, 2, 28)


def test_history_must_precede_run_date_and_cover_full_window():
    with pytest.raises(ConfigurationError, match="after the run date"):
        Calendar(date(2023, 1, 1), date(2024, 1, 1))
    Calendar(date(2025, 12, 1), date(2024, 1, 1)).require_full_window()
    with pytest.raises(ConfigurationError, match="covers only 23"):
        Calendar(date(2025, 11, 30), date(2024, 1, 1)).require_full_window()


def test_split_by_horizon_or_by_fraction():
    assert HoldoutSplit(CALENDAR.months, 6).test_months[0] == date(2026, 2, 28)
    assert HoldoutSplit.by_fraction(CALENDAR.months, 0.8).train_length == 24


@pytest.mark.parametrize("horizon", [-1, 0, 31, 32])
def test_split_requires_training_and_test_months(horizon):
    with pytest.raises(ConfigurationError):
        HoldoutSplit(CALENDAR.months, horizon)


def test_overrides_change_only_specified_settings():
    labels = [{"demand_type": "steady", "candidate_models": ["Naive"]}]
    settings = Settings(CALENDAR).overridden(
        {
            "horizon": 3,
            "scope": {"warehouses": ["20"]},
            "clustering": {"labels": labels},
        }
    )
    assert (settings.horizon, settings.scope.warehouses) == (3, ("20",))
    assert settings.scope.price_lists == (11, 12, 13, 14)
    assert settings.clustering.labels == (ClusterLabel("steady", ("Naive",)),)


def test_unknown_setting_is_rejected():
    with pytest.raises(ConfigurationError, match="safety_month'"):
        Settings(CALENDAR).overridden({"policy": {"safety_month": 1}})
