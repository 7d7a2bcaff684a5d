"""Monthly demand in three formats: a series per item, a long panel and a wide matrix.

The series (see `functions.series`) is the primary format. The other two are derived from it without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    last_day,
    lit,
    posexplode_outer,
    when,
)

from sparecast.frames import create_local_df
from sparecast.functions import series
from sparecast.functions.numbers import TICKS_PER_UNIT, quantity_sum, ticks
from sparecast.functions.sql import array_of, explode_with_keys
from sparecast.operators.ledger import aggregate_item_documents
from sparecast.periods import Calendar
from sparecast.sources.buckets import Bucketing


def build_demand_history(
    items: DataFrame,
    ledger: DataFrame,
    calendar: Calendar,
    count_invoices: bool = False,
    item_bucketing: Bucketing | None = None,
) -> DataFrame:
    """Left-join items to the output of `build_sales_series`, zero-filling items with no ledger lines."""
    sales = build_sales_series(ledger, calendar, count_invoices, item_bucketing)
    return fill_missing_series(
        items.join(sales, "item_id", "left"), calendar.months
    ).fillna(0, sales.columns[2:])


def fill_missing_series(items: DataFrame, months: Sequence[date]) -> DataFrame:
    """Replace the null `series` of items that were never sold with zeros."""
    return items.withColumn(
        "series", coalesce("series", array_repeat(lit(0.0), len(months)))
    )


def build_sales_series(
    ledger: DataFrame,
    calendar: Calendar,
    count_invoices: bool = False,
    item_bucketing: Bucketing | None = None,
) -> DataFrame:
    """Aggregate the ledger per item into a gap-free `series` of monthly net units, and `units_24m` in the date window.

    With `count_invoices`, also add `net_invoices` for that window. `ledger` must go back to the calendar's
    `first_day`. All values come from a single aggregation with a fixed-size buffer per item, so even a best-selling
    item shuffles only one row per task.

    Counting distinct invoices needs an aggregation entry for nearly every line. Pass `item_bucketing` for a large
    ledger, so that each task holds the entries and buffers of only one bucket.
    """
    in_window = col("doc_date") >= calendar.window_start
    totals = {"units_24m": quantity_sum(when(in_window, col("net_qty")))}
    if count_invoices:
        if item_bucketing:
            ledger = item_bucketing.deal(
                ledger,
                "doc_id",
                lambda lines, partition_key: aggregate_item_documents(
                    lines, partition_key, "doc_date"
                ),
            )
        else:
            ledger = aggregate_item_documents(ledger, "doc_date")
        totals["net_invoices"] = F.sum(when(in_window, col("sign")))

    months = calendar.months
    monthly_sums = (
        f"coalesce(sum(ticks) FILTER (WHERE position = {position}) / {TICKS_PER_UNIT}, 0d)"
        for position in range(len(months))
    )
    position = when(
        col("doc_date") >= calendar.history_start, _month_index("doc_date", months)
    )
    return (
        ledger.withColumns({"position": position, "ticks": ticks("net_qty")})
        .groupBy("item_id")
        .agg(
            expr(array_of(monthly_sums)).alias("series"),
            *[total.alias(name) for name, total in totals.items()],
        )
    )


def aggregate_monthly_demand(ledger: DataFrame) -> DataFrame:
    """Aggregate net `qty` and `line_count` per item and month, omitting those with no ledger lines."""
    return (
        ledger.where("item_id IS NOT NULL")
        .groupBy("item_id", last_day("doc_date").alias("month"))
        .agg(quantity_sum("net_qty").alias("qty"), count("*").alias("line_count"))
    )


def clip_negative_demand(history: DataFrame) -> DataFrame:
    """Set the months in which returns exceed sales to 0, as forecasting expects."""
    return history.withColumn("series", expr(series.clip_negatives("series")))


def month_at(position: str, months: Sequence[date]) -> Column:
    """Return the month at a zero-based position in a series."""
    dates = array_of(f"DATE '{month}'" for month in months)
    return expr(f"get({dates}, {position})")


def _month_index(date_column: str, months: Sequence[date]) -> Column:
    return expr(
        f"(year({date_column}) - {months[0].year}) * 12 + month({date_column}) - {months[0].month}"
    )


def to_panel(
    history: DataFrame, months: Sequence[date], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each series into one (item_id, month, qty) row per element."""
    exploded = history.select(
        "item_id", *keep, posexplode_outer("series").alias("position", "qty")
    )
    return exploded.select(
        "item_id", month_at("position", months).alias("month"), "qty", *keep
    )


def month_column(month: date) -> str:
    """Return a month's matrix column name, in the format familiar to spreadsheet users."""
    return f"venta_{month:%Y_%m}"


def month_columns(months: Sequence[date]) -> list[Column]:
    """Return one named column per element of `series`, in date order."""
    return [
        expr(f"series[{position}] AS {month_column(month)}")
        for position, month in enumerate(months)
    ]


def year_columns(months: Sequence[date]) -> list[Column]:
    """Return one `qty_<year>` total of `series` per calendar year, including the current partial year."""
    columns = []
    for year, group in groupby(months, key=lambda month: month.year):
        year_months = list(group)
        year_slice = (
            f"slice(series, {months.index(year_months[0]) + 1}, {len(year_months)})"
        )
        columns.append(expr(f"{series.total(year_slice)} AS qty_{year}"))
    return columns


def is_period_column(name: str) -> bool:
    """Return whether `name` matches the naming pattern of `month_columns` or `year_columns`."""
    return re.fullmatch(r"venta_\d{4}_\d\d|qty_\d{4}", name) is not None


def to_matrix(
    history: DataFrame, months: Sequence[date], keep: Sequence[str] = ()
) -> DataFrame:
    """Expand each series into one column per month."""
    return history.select("item_id", *keep, *month_columns(months))


def from_matrix(matrix: DataFrame, months: Sequence[date]) -> DataFrame:
    """Combine the month columns back into a series."""
    return matrix.select("item_id", array(*map(month_column, months)).alias("series"))


def build_matrix_dates(spark: SparkSession, months: Sequence[date]) -> DataFrame:
    """Build a lookup table from matrix column name to month."""
    return create_local_df(
        spark,
        [(month_column(month), month) for month in months],
        "column_name string, month date",
    )


def aggregate_annual_demand(history: DataFrame, months: Sequence[date]) -> DataFrame:
    """Sum net units per item and calendar year."""
    years = sorted({month.year for month in months})
    return history.select(
        "item_id",
        explode_with_keys(years, array(*year_columns(months))).alias("year", "qty"),
    )


def audit_negative_demand(history: DataFrame, months: Sequence[date]) -> DataFrame:
    """Count the item-months in which returns exceed sales: one row per month, and one for period 'all'."""
    periods = [f"{month:%Y-%m}" for month in months]
    # Each negative month counts in its own period and in 'all', where an item is counted once, at its first one.
    negative_totals = (
        history.where("array_min(series) < 0")
        .selectExpr(
            "array_position(transform(series, y -> y < 0), true) - 1 AS first_negative",
            "posexplode(series) AS (position, qty)",
        )
        .where("qty < 0")
        .withColumn("period", explode(array(get(lit(periods), "position"), lit("all"))))
        .groupBy("period")
        .agg(
            count("*").alias("negative_rows"),
            expr("count_if(period <> 'all' OR position = first_negative) AS items"),
            quantity_sum("qty").alias("negative_qty"),
        )
    )
    all_periods = create_local_df(
        history.sparkSession,
        [(period,) for period in [*periods, "all"]],
        "period string",
    )
    return all_periods.join(negative_totals, "period", "left").fillna(0)


def series_completeness(history: DataFrame, min_months: int) -> DataFrame:
    """Count each series' non-null and positive months, and flag series with fewer than `min_months` non-null."""
    return history.selectExpr(
        "item_id",
        "series",
        "size(array_compact(series)) AS months_present",
        f"size({series.positives('series')}) AS positive_months",
        f"{series.sum_of('array_compact(series)')} AS total_qty",
        f"size(array_compact(series)) < {min_months} AS incomplete",
    )
