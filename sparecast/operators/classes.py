"""Commercial item classification: ABC class by revenue, and supply type for stocking decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rint, try_divide

from sparecast.config import ClassRules
from sparecast.functions import series
from sparecast.functions.numbers import first_match, round_half_even
from sparecast.operators.ranking import rank_globally, rank_within_group
from sparecast.periods import WINDOW_MONTHS

_WINDOW = series.last("series", WINDOW_MONTHS)


def with_revenue(history: DataFrame) -> DataFrame:
    """Add `qty_24m`, the last 24 months' net units, and their `est_revenue` at the last purchase price."""
    # These two decimal types multiply without precision loss, so exact .5 ties are rounded correctly.
    revenue_sql = "CAST(qty_24m AS decimal(19, 4)) * CAST(coalesce(last_purchase_price, 0) AS decimal(18, 4))"
    return history.withColumn("qty_24m", expr(series.total(_WINDOW))).withColumn(
        "est_revenue", expr(f"double(bround({revenue_sql}))")
    )


def with_sales_frequency(history: DataFrame) -> DataFrame:
    """Add `active_months` and `active_pct`, the count and percentage of the last 24 months with positive demand."""
    return history.withColumn(
        "active_months", expr(f"size({series.positives(_WINDOW)})")
    ).withColumn(
        "active_pct",
        round_half_even(
            expr(f"100 * active_months / least(size(series), {WINDOW_MONTHS})"), 2
        ),
    )


def with_abc_class(items: DataFrame, rules: ClassRules = ClassRules()) -> DataFrame:
    """Rank all items by `est_revenue` and assign an ABC class by cumulative revenue share.

    Classification uses the cumulative share rounded to four decimal places. `rules.share_places` also rounds each
    item's share before summing, as a spreadsheet would. That suits only small catalogues: in a large one nearly all
    shares round to 0, and nearly everything is classified as high.
    """
    order_by = [desc("est_revenue"), "item_id"]
    if rules.share_places is None:
        ranked = rank_globally(
            items.withColumn("part", col("est_revenue")), order_by, running_sum="part"
        )
        denominator = "grand_total"
    else:
        denominator = f"1e{rules.share_places}"
        share = try_divide("est_revenue", items.agg(F.sum("est_revenue")).scalar())
        ranked = rank_globally(
            items.withColumn("part", rint(share * expr(denominator))),
            order_by,
            running_sum="part",
        )

    cumulative_share = expr(
        f"coalesce(rint(try_divide(running_total * 1e4, {denominator})) / 1e4, 0d)"
    )
    abc_class = first_match(
        [
            (expr("est_revenue <= 0"), "low"),
            (cumulative_share <= rules.high_share, "high"),
            (cumulative_share <= rules.medium_share, "medium"),
        ],
        otherwise="low",
    )
    return ranked.withColumns(
        {
            "share": expr(f"coalesce(try_divide(part, {denominator}), 0d)"),
            "cumulative_share": expr(
                f"coalesce(try_divide(running_total, {denominator}), 0d)"
            ),
            "abc_class": abc_class,
        }
    ).drop("part", "running_total", "grand_total")


def with_supply_type(items: DataFrame, rules: ClassRules = ClassRules()) -> DataFrame:
    """Classify items by `active_months`, falling back to `est_revenue` for rarely sold items."""
    has_repeat_sales = col("active_months") >= rules.occasional_months
    supply_type = first_match(
        [
            (col("active_months") >= rules.regular_months, "regular_stock"),
            (has_repeat_sales, "occasional_stock"),
            (col("est_revenue") >= rules.project_revenue, "project_item"),
        ],
        otherwise="special_order",
    )
    return items.withColumns(
        {"supply_type": supply_type, "forecast_candidate": has_repeat_sales}
    )


def rank_by_supply_type(items: DataFrame) -> DataFrame:
    """Rank items by revenue within each supply type, the order in which planners review them."""
    return rank_within_group(items, "supply_type", [desc("est_revenue"), "item_id"])
