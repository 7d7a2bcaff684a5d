from datetime import date

import pytest

from sparecast.config import ClassRules, EligibilityRules
from sparecast.frames import create_local_df
from sparecast.operators import classes, policy
from sparecast.operators.eligibility import with_eligibility
from tests.builders import collect_column_by_key, history


def advise(spark, *positions):
    """Return reorder advice for (on_hand, committed_qty, units_24m) tuples: one brand, 60-day lead time, price 100."""
    items_df = create_local_df(
        spark, positions, "on_hand double, committed_qty double, units_24m double"
    ).selectExpr(
        "*",
        "'X' AS brand",
        "0d AS on_order",
        "60d AS lead_days",
        "6d AS target_months",
        "100 AS last_purchase_price",
    )
    return policy.with_advice(items_df)


EXPECTED_RECOMMENDATIONS = {
    (5, 0, 0): (0, None, "no_sales", 0),
    (5, 8, 240): (68, -2.8, "urgent_no_stock", 3780),
    (25, 0, 240): (40, 0, "urgent_minimum", 0),
    (45, 0, 240): (0, 2, "evaluate", 2700),
    (55, 0, 240): (0, 3, "not_yet", 1350),
    (65, 0, 240): (0, 4, "not_yet", 0),
    (100, 0, 240): (0, 7.5, "overstock", 0),
    (5, 0, -24): (0, None, "not_yet", 0),
}


@pytest.mark.parametrize(("position", "expected"), EXPECTED_RECOMMENDATIONS.items())
def test_decision_at_each_threshold(spark, position, expected):
    recommendation = (
        advise(spark, position)
        .select("order_qty", "months_to_reorder", "decision", "score")
        .first()
    )
    assert tuple(recommendation) == pytest.approx(expected)


def test_float_error_does_not_change_decision_at_reorder_point(spark):
    boundary_positions = [
        (tenths / 10, 0, tenths * 96 / 100) for tenths in range(1, 200)
    ]
    assert advise(spark, *boundary_positions).select(
        "decision", "score"
    ).distinct().collect() == [("urgent_minimum", 0)]


def test_brand_priority_sums_item_risk_scores(spark):
    brand = policy.brand_priority(advise(spark, *EXPECTED_RECOMMENDATIONS)).first()
    assert (brand.items, brand.urgent_items, brand.evaluate_items, brand.priority) == (
        8,
        2,
        1,
        "medium",
    )
    assert brand.score == pytest.approx(7830)


def test_brand_priority_thresholds(spark):
    expected = {
        1000: "none",
        1000.01: "low",
        4999.99: "low",
        5000: "medium",
        10000: "high",
    }
    items_df = create_local_df(
        spark, [(score,) for score in expected], "brand double"
    ).selectExpr(
        "brand",
        "'not_yet' AS decision",
        *[f"brand AS {amount_col}" for amount_col in policy.RISK_AMOUNTS],
    )
    assert (
        collect_column_by_key(policy.brand_priority(items_df), "priority", key="brand")
        == expected
    )


@pytest.mark.parametrize(
    ("units", "bought", "expected"),
    [
        (48, None, (5, "normal")),
        (None, date(2025, 7, 18), (None, "infinite_new")),
        (0, date(2025, 7, 17), (None, "infinite")),
        (0, None, (None, "infinite")),
        (-1, date(2026, 7, 1), (None, "")),
    ],
)
def test_coverage_distinguishes_dead_stock_from_new_stock(
    spark, units, bought, expected
):
    item_df = create_local_df(
        spark,
        [(10, units, bought)],
        "on_hand double, units_24m double, last_purchase_date date",
    )
    assert (
        policy.with_coverage(item_df, date(2026, 7, 18))
        .select("coverage", "coverage_class")
        .first()
        == expected
    )


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        ([500, 300, 150, 50, 0], ["high", "high", "medium", "low", "low"]),
        ([80_005, 15_001, 4_994], ["high", "low", "low"]),
        ([5, -5], ["high", "low"]),
    ],
)
def test_abc_classifies_by_cumulative_revenue_share(
    spark, many_partitions, revenues, expected
):
    items_df = create_local_df(
        spark, enumerate(revenues), "item_id int, est_revenue double"
    )
    assert collect_column_by_key(classes.with_abc_class(items_df), "abc_class") == dict(
        enumerate(expected)
    )


def test_abc_handles_very_small_revenue_shares(spark, many_partitions):
    items_df = spark.range(50_000).selectExpr("id AS item_id", "7d AS est_revenue")
    counts_df = classes.with_abc_class(items_df).groupBy("abc_class").count()
    assert collect_column_by_key(counts_df, "count", key="abc_class") == {
        "high": 40_002,
        "medium": 7_500,
        "low": 2_498,
    }


def test_abc_can_truncate_shares_before_summing(spark):
    items_df = spark.range(3).selectExpr("id AS item_id", "7d AS est_revenue")
    classified_df = classes.with_abc_class(items_df, ClassRules(share_places=4))
    assert collect_column_by_key(classified_df, "cumulative_share") == {
        0: 0.3333,
        1: 0.6666,
        2: 0.9999,
    }


def test_revenue_rounds_half_to_even(spark):
    history_df = history(
        spark,
        {
            "down": [99] + [0] * 23 + [55],
            "up": [0] * 24 + [45],
            "negative": [0] * 24 + [-15],
        },
    )
    revenue_df = classes.with_revenue(
        history_df.selectExpr("*", "1.1 AS last_purchase_price")
    )
    assert collect_column_by_key(revenue_df, "est_revenue") == {
        "down": 60,
        "up": 50,
        "negative": -16,
    }


@pytest.mark.parametrize(
    ("months", "revenue", "expected"),
    [
        (6, 0, ("regular_stock", True)),
        (3, 5000, ("occasional_stock", True)),
        (2, 1000, ("project_item", False)),
        (2, 999, ("special_order", False)),
    ],
)
def test_supply_type_thresholds(spark, months, revenue, expected):
    item_df = create_local_df(
        spark, [(months, revenue)], "active_months int, est_revenue double"
    )
    assert (
        classes.with_supply_type(item_df)
        .select("supply_type", "forecast_candidate")
        .first()
        == expected
    )


@pytest.mark.parametrize(
    ("months", "units", "on_hand", "rules", "reason"),
    [
        (6, 0, 1, EligibilityRules(), "no_sales"),
        (5, 100, 1, EligibilityRules(), "few_months"),
        (5, 100, 1, EligibilityRules(min_active_months=3), "low_frequency"),
        (6, 11.9999, 1, EligibilityRules(), "low_mean"),
        (6, -30, 1, EligibilityRules(), "low_mean"),
        (6, 12, 6.0001, EligibilityRules(), "excess_coverage"),
        (6, 12, 6, EligibilityRules(), "eligible"),
    ],
)
def test_eligibility_reports_first_failed_rule(
    spark, months, units, on_hand, rules, reason
):
    item_df = history(spark, {"a": [1] * months + [0] * (24 - months)})
    result = with_eligibility(
        item_df.selectExpr("*", f"{units}d AS units_24m", f"{on_hand}d AS on_hand"),
        rules,
    ).first()
    assert (result.reason, result.eligible) == (reason, reason == "eligible")
