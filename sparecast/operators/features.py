"""Demand features over each item's last 24 months, including months with negative demand.

Features are computed row-wise from `series`, and Spark prunes any that are not selected.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparecast.functions import series
from sparecast.functions.numbers import TICKS_PER_UNIT, TOLERANCE, snap_to_zero
from sparecast.functions.sql import array_of, double_literal
from sparecast.periods import WINDOW_MONTHS

SIZE_FEATURES = (
    "mean_qty",
    "std_qty",
    "cv",
    "max_qty",
    "median_qty",
    "iqr",
    "peak_months",
    "max_to_mean",
    "concentration",
)
GAP_FEATURES = (
    "active_months",
    "zero_pct",
    "mean_when_active",
    "adi",
    "longest_zero_run",
    "months_since_sale",
    "active_cv",
)
TREND_FEATURES = ("trend_slope", "seasonal_corr")
GROWTH_FEATURES = (
    "last_3",
    "last_6",
    "previous_6",
    "growth_pct",
    "recent_share",
    "top_3_share",
    "peak_month_no",
    "seasonality_index",
)

_WINDOW = series.last("series", WINDOW_MONTHS)
_MONTHS_PER_YEAR = 12
_EPSILON = 1e-12


def with_demand_features(history: DataFrame) -> DataFrame:
    """Add all size, gap and trend features."""
    return with_trend_features(with_gap_features(with_size_features(history)))


def with_size_features(history: DataFrame) -> DataFrame:
    """Add level, dispersion and peak statistics of monthly demand."""
    q1, median, q3 = (
        series.quantile("_sorted", WINDOW_MONTHS, probability)
        for probability in (0.25, 0.5, 0.75)
    )
    return _with_derived_columns(
        history,
        {"_sorted": f"sort_array({_WINDOW})"},
        {
            "mean_qty": f"{series.total('_sorted')} / {WINDOW_MONTHS}",
            "std_qty": f"sqrt({series.sum_squared_deviations('_sorted')} / {WINDOW_MONTHS - 1})",
            "max_qty": "array_max(_sorted)",
            "median_qty": median,
            "iqr": f"{q3} - {q1}",
        },
        {
            "cv": "if(mean_qty > 0, std_qty / mean_qty, 0d)",
            "peak_months": f"size(filter({series.subtract_scalar('_sorted', 'mean_qty + std_qty')}, y -> y > {TOLERANCE}))",
            "max_to_mean": "if(mean_qty > 0, max_qty / mean_qty, 0d)",
            "concentration": f"if(mean_qty = 0, 0d, {series.mean(series.last('_sorted', 3))} / mean_qty)",
        },
    )


def with_gap_features(history: DataFrame) -> DataFrame:
    """Add intermittency features. `adi` (average demand interval) is total months divided by months with a sale."""
    last_sale_position = f"coalesce(array_max({series.sale_positions('_window')}), 0)"
    sales_std = f"sqrt({series.sum_squared_deviations('_sales')} / active_months)"
    return _with_derived_columns(
        history,
        {"_window": _WINDOW},
        {"_sales": series.positives("_window")},
        {"active_months": "size(_sales)"},
        {
            "zero_pct": f"100 * size(filter(_window, y -> y = 0)) / {WINDOW_MONTHS}",
            "mean_when_active": f"if(active_months > 0, {series.total('_window')} / active_months, 0d)",
            "adi": f"{WINDOW_MONTHS} / greatest(active_months, 1)",
            "longest_zero_run": series.longest_zero_run("_window"),
            "months_since_sale": f"{WINDOW_MONTHS} - {last_sale_position}",
            "active_cv": f"if(active_months > 0, {sales_std} / {series.mean('_sales')}, 0d)",
        },
    )


def with_trend_features(history: DataFrame) -> DataFrame:
    """Add the least-squares slope per month and the correlation between the first and second year."""
    offsets = [position - (WINDOW_MONTHS - 1) / 2 for position in range(WINDOW_MONTHS)]
    centred_time = array_of(map(double_literal, offsets))
    slope = f"{series.dot('_window', centred_time)} / {double_literal(sum(offset**2 for offset in offsets))}"
    corr_numerator = series.dot(
        series.subtract_mean("_earlier"), series.subtract_mean("_later")
    )
    corr_denominator = f"sqrt({series.sum_squared_deviations('_earlier')} * {series.sum_squared_deviations('_later')})"
    no_net_sales = f"{series.total('_earlier')} = 0 AND {series.total('_later')} = 0"
    trends = _with_derived_columns(
        history,
        {"_window": _WINDOW},
        {
            "_earlier": series.first("_window", _MONTHS_PER_YEAR),
            "_later": series.last("_window", _MONTHS_PER_YEAR),
        },
        {
            "trend_slope": f"if({series.total('_window')} = 0, 0d, {slope})",
            "seasonal_corr": f"if({no_net_sales}, 0d, coalesce(try_divide({corr_numerator}, {corr_denominator}), 0d))",
        },
    )
    return trends.withColumns(
        {name: snap_to_zero(name, _EPSILON) for name in TREND_FEATURES}
    )


def with_growth_features(history: DataFrame, last_month: date) -> DataFrame:
    """Add recent totals, their growth and the calendar month with the highest mean (the earliest on ties).

    `seasonality_index` is the range of the calendar-month means divided by the overall mean. Ratios are null
    unless the denominator is positive.
    """
    positions = [
        (month - last_month.month - 1) % _MONTHS_PER_YEAR
        for month in range(1, _MONTHS_PER_YEAR + 1)
    ]
    month_totals = (
        f"{series.ticks_at('_window', i)} + {series.ticks_at('_window', i + _MONTHS_PER_YEAR)}"
        for i in positions
    )
    seasonal_range = (
        f"(array_max(_by_month) - array_min(_by_month)) / 2 / {TICKS_PER_UNIT}"
    )
    return _with_derived_columns(
        history,
        {"_window": _WINDOW},
        {
            "_total": series.total("_window"),
            "_by_month": array_of(month_totals),
            "last_3": series.total(series.last("_window", 3)),
            "last_6": series.total(series.last("_window", 6)),
            "previous_6": series.total(
                series.first(series.last("_window", _MONTHS_PER_YEAR), 6)
            ),
        },
        {
            "growth_pct": "if(previous_6 > 0, 100 * (last_6 - previous_6) / previous_6, NULL)",
            "recent_share": "if(_total > 0, last_6 / _total, NULL)",
            "top_3_share": f"if(_total > 0, {series.total(series.last('sort_array(_window)', 3))} / _total, NULL)",
            "peak_month_no": "int(array_position(_by_month, array_max(_by_month)))",
            "seasonality_index": f"if(_total > 0, {seasonal_range} / (_total / {WINDOW_MONTHS}), NULL)",
        },
    )


def _with_derived_columns(df: DataFrame, *steps: dict[str, str]) -> DataFrame:
    """Add SQL expression columns in dependent steps, then drop the underscore-prefixed temporary columns."""
    for step in steps:
        df = df.withColumns({name: expr(sql) for name, sql in step.items()})
    return df.drop(*[name for step in steps for name in step if name.startswith("_")])
