"""Forecast eligibility: flag items with sufficient demand and no excess stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sparecast.config import EligibilityRules
from sparecast.functions import series
from sparecast.functions.numbers import first_match
from sparecast.operators.classes import with_sales_frequency
from sparecast.periods import WINDOW_MONTHS

ELIGIBILITY_COLUMNS = (
    "item_id",
    "units_24m",
    "active_months",
    "recent_mean",
    "recent_ratio",
    "eligible",
    "reason",
)


def with_recent_demand(history: DataFrame, recent_months: int = 6) -> DataFrame:
    """Add `recent_mean` over the last `recent_months`, and its `recent_ratio` to the 24-month `avg_monthly`."""
    return history.withColumns(
        {
            "avg_monthly": expr(f"units_24m / {WINDOW_MONTHS}"),
            "recent_mean": expr(
                f"{series.total(series.last('series', recent_months))} / {recent_months}"
            ),
        }
    ).withColumn(
        "recent_ratio", expr("if(units_24m > 0, recent_mean / avg_monthly, 0d)")
    )


def with_eligibility(
    history: DataFrame, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Add `eligible` and `reason` (the first failed rule) to items with `series` and `on_hand` columns."""
    units = col("units_24m")
    reason = first_match(
        [
            (units == 0, "no_sales"),
            (col("active_months") < rules.min_active_months, "few_months"),
            (col("active_pct") < rules.min_active_pct, "low_frequency"),
            (units < rules.min_monthly_units * WINDOW_MONTHS, "low_mean"),
            (
                col("on_hand") > units * (rules.max_coverage_months / WINDOW_MONTHS),
                "excess_coverage",
            ),
        ],
        otherwise="eligible",
    )
    return (
        with_recent_demand(with_sales_frequency(history), rules.recent_months)
        .withColumn("reason", reason)
        .withColumn("eligible", expr("reason = 'eligible'"))
    )
