"""Business rules and model settings for a planning run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any

from sparecast.errors import ConfigurationError
from sparecast.periods import Calendar, HoldoutSplit

CLUSTER_FEATURES = (
    "units_24m",
    "net_invoices",
    "recent_ratio",
    "peak_months",
    "months_since_sale",
    "trend_slope",
    "seasonal_corr",
    "active_cv",
)

PROFILE_FEATURES = (
    *CLUSTER_FEATURES,
    "customers",
    "cv",
    "active_months",
    "longest_zero_run",
)

# Ordered by priority: when two features are correlated, pruning keeps the one listed first.
CANDIDATE_FEATURES = (
    "units_24m",
    "avg_monthly",
    "net_invoices",
    "customers",
    "active_months",
    "active_pct",
    "recent_mean",
    "recent_ratio",
    "std_qty",
    "cv",
    "max_qty",
    "median_qty",
    "iqr",
    "peak_months",
    "max_to_mean",
    "concentration",
    "zero_pct",
    "mean_when_active",
    "adi",
    "longest_zero_run",
    "months_since_sale",
    "trend_slope",
    "seasonal_corr",
    "active_cv",
)


@dataclass(frozen=True)
class Scope:
    """Stock and price list filters for a planning run."""

    warehouses: tuple[str, ...] = ("11", "14")
    price_lists: tuple[int, ...] = (11, 12, 13, 14)
    include_out_of_stock: bool = False


@dataclass(frozen=True)
class ClassRules:
    """Thresholds for ABC and supply type classification."""

    high_share: float = 0.80
    medium_share: float = 0.95
    share_places: int | None = None
    regular_months: int = 6
    occasional_months: int = 3
    project_revenue: float = 1000.0


@dataclass(frozen=True)
class StockPolicy:
    """Reorder thresholds and stockout cost parameters."""

    safety_months: float = 0.5
    days_per_month: int = 30
    new_stock_months: int = 12
    evaluate_months: float = 2.0
    risk_months: float = 3.0
    markup: float = 1.35
    high_priority: float = 10_000.0
    medium_priority: float = 5_000.0
    low_priority: float = 1_000.0


@dataclass(frozen=True)
class EligibilityRules:
    """Demand thresholds an item must meet to be eligible for forecasting."""

    min_active_months: int = 6
    min_active_pct: float = 25.0
    min_monthly_units: float = 0.5
    max_coverage_months: float = 12.0
    recent_months: int = 6


@dataclass(frozen=True)
class ClusterLabel:
    """A cluster's demand type and candidate forecast models."""

    demand_type: str
    candidate_models: tuple[str, ...]


@dataclass(frozen=True)
class ClusterSettings:
    """Clustering features, cluster count, labels and review metadata.

    Clusters are numbered by size. If `labels` is empty, labels are inferred from each cluster's demand. In the density
    cross-check, an item is a core point if `density_min_items` lie within `density_radius` in scaled feature space.
    """

    count: int = 4
    seed: int = 42
    features: tuple[str, ...] = CLUSTER_FEATURES
    labels: tuple[ClusterLabel, ...] = ()
    reviewed_by: str = "planning"
    review_comment: str = (
        "Stamped by the clustering stage, which stores the figures behind each label as 'profiles'."
    )
    density_radius: float = 1.5
    density_min_items: int = 8

    def require_enough_labels(self) -> None:
        if 0 < len(self.labels) < self.count:
            raise ConfigurationError(
                f"{self.count} clusters need as many labels, but there are {len(self.labels)}"
            )


@dataclass(frozen=True)
class CandidateSettings:
    """Hyperparameters for the more expensive forecast models. Boosting uses early stopping on validation error."""

    arima_max_lags: int = 3
    arima_shock_step: float = 0.1
    forest_trees: int = 20
    tree_depth: int = 5
    max_boosting_rounds: int = 100
    seed: int = 42


@dataclass(frozen=True)
class Settings:
    """Complete configuration for a planning run.

    `horizon` is the forecast horizon in months. It is also the holdout length unless `train_fraction` is set.
    """

    calendar: Calendar
    horizon: int = 6
    train_fraction: float | None = None
    scope: Scope = Scope()
    classes: ClassRules = ClassRules()
    policy: StockPolicy = StockPolicy()
    eligibility: EligibilityRules = EligibilityRules()
    clustering: ClusterSettings = ClusterSettings()
    candidates: CandidateSettings = CandidateSettings()

    @property
    def split(self) -> HoldoutSplit:
        if self.train_fraction is not None:
            return HoldoutSplit.by_fraction(self.calendar.months, self.train_fraction)
        return HoldoutSplit(self.calendar.months, self.horizon)

    def overridden(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with nested overrides applied, e.g. {"policy": {"safety_months": 1.0}} from a settings file."""
        return _apply_overrides(self, overrides)


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    field_names = [field.name for field in fields(section)]
    changes = {}
    for name, value in overrides.items():
        if name not in field_names:
            raise ConfigurationError(
                f"Unknown setting '{name}'; expected one of {', '.join(field_names)}"
            )
        if is_dataclass(current := getattr(section, name)):
            changes[name] = _apply_overrides(current, value)
        elif name == "labels":
            changes[name] = tuple(
                ClusterLabel(label["demand_type"], tuple(label["candidate_models"]))
                for label in value
            )
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **changes)
