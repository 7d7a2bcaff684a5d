from datetime import date

import pytest

from sparecast.errors import KeyViolationError, SchemaError
from sparecast.frames import create_local_df
from sparecast.guards import require_one_to_one
from sparecast.operators import demand, sheets
from sparecast.operators.behaviour import BEHAVIOUR_CLASSES, with_behaviour_classes
from sparecast.operators.features import with_demand_features, with_growth_features
from tests.builders import (
    collect_by_key,
    collect_column_by_key,
    history,
    split,
    collect_sorted_tuples,
)

SERIES = {
    "zero": [0] * 24,
    "flat": [13] * 24,
    "ramp": range(1, 25),
    "every3": [0, 0, 6] * 8,
    "lumpy": [0, 4, 0, 0, 0, 10, 0, 2, 0, 0, 0, 0, 0, 6, 0, 0, 0, 30, 0, 0, 1, 0, 0, 0],
    "returned": [5, 0, 0, -5] + [0] * 20,
}
EXPECTED_METRICS = {
    "std_qty": [0, 0, 7.0711, 2.8893, 6.3928, 1.4744],
    "cv": [0, 0, 0.5657, 1.4446, 2.8948, 0],
    "iqr": [0, 0, 11.5, 6, 0.25, 0],
    "peak_months": [0, 0, 5, 8, 2, 1],
    "adi": [24, 1, 1, 3, 4, 24],
    "longest_zero_run": [24, 0, 0, 2, 5, 20],
    "months_since_sale": [24, 0, 0, 0, 3, 23],
    "trend_slope": [0, 0, 1, 0.0417, 0.0578, 0],
    "concentration": [0, 1, 1.84, 3, 6.9434, 0],
    "seasonal_corr": [0, 0, 1, 1, 0.9639, 0],
    "active_cv": [0, 0, 0.5538, 0, 1.1215, 0],
}


def test_demand_features_match_known_values_and_ignore_older_months(spark):
    features = collect_by_key(
        with_demand_features(
            history(spark, {name: [500, *values] for name, values in SERIES.items()})
        )
    )
    for feature, expected in EXPECTED_METRICS.items():
        assert [features[name][feature] for name in SERIES] == pytest.approx(
            expected, abs=5e-5
        ), feature


def test_demand_features_suppress_floating_point_noise(spark):
    features = collect_by_key(
        with_demand_features(
            history(spark, {"constant": [0.1] * 24, "cancelling": [0.1, 0.2, -0.3] * 8})
        )
    )
    constant = features["constant"]
    cancelling = features["cancelling"]
    assert (
        constant.std_qty,
        constant.active_cv,
        constant.seasonal_corr,
        constant.trend_slope,
    ) == (0, 0, 0, 0)
    assert (
        cancelling.cv,
        cancelling.concentration,
        cancelling.seasonal_corr,
        cancelling.trend_slope,
    ) == (0, 0, 0, 0)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "frequency_class",
            {
                18: "high",
                17: "medium",
                12: "medium",
                6: "low",
                3: "sporadic",
                2: "very_low",
            },
        ),
        (
            "seasonality_class",
            {
                0.7 - 1e-12: "strong",
                0.69: "moderate",
                0.4: "moderate",
                0.2: "weak",
                -1: "none",
            },
        ),
        (
            "intermittency_class",
            {2: "low", 3: "moderate", 5: "moderate", 11: "high", 12: "critical"},
        ),
        (
            "recency_class",
            {
                1: "very_recent",
                3: "recent",
                6: "moderately_recent",
                12: "old",
                13: "very_old",
            },
        ),
        (
            "variability_class",
            {0.5: "low", 1 + 1e-12: "moderate", 2: "high", 2.01: "extreme"},
        ),
        ("active_variability_class", {0.5: "low", 0.51: "moderate"}),
        ("concentration_class", {1.5: "low", 3: "moderate", 3.01: "high"}),
        (
            "trend_class",
            {0.11: "rising", 0.1: "stable", -0.1: "stable", -0.11: "falling"},
        ),
    ],
)
def test_behaviour_class_boundaries(spark, name, expected):
    feature = BEHAVIOUR_CLASSES[name].feature
    values_df = create_local_df(
        spark, [(value,) for value in expected], f"{feature} double"
    )
    assert (
        collect_column_by_key(
            with_behaviour_classes(values_df, [name]), name, key=feature
        )
        == expected
    )


def test_long_and_wide_formats_preserve_series_values(spark):
    months = split(24, 6).months
    history_df = history(spark, SERIES)
    expected_rows = [
        (item, month, qty)
        for item, values in SERIES.items()
        for month, qty in zip(months, values, strict=True)
    ]
    assert collect_sorted_tuples(demand.to_panel(history_df, months)) == sorted(
        expected_rows
    )
    assert collect_sorted_tuples(
        demand.from_matrix(demand.to_matrix(history_df, months), months)
    ) == collect_sorted_tuples(history_df)
    assert collect_sorted_tuples(
        sheets.build_sheet_history(demand.to_matrix(history_df, months))
    ) == collect_sorted_tuples(history_df)


def test_missing_month_marks_series_incomplete(spark):
    incomplete_df = create_local_df(
        spark, [("a", [4, None, -1])], "item_id string, series array<double>"
    )
    actual = collect_sorted_tuples(demand.series_completeness(incomplete_df, 3))
    assert actual == [("a", [4, None, -1], 2, 1, 3, True)]


@pytest.mark.parametrize("other", [["a"], ["a", "b", "c"], ["a", "b", "b"]])
def test_one_to_one_check_rejects_missing_extra_and_duplicate_keys(spark, other):
    def build_items(item_ids):
        return create_local_df(
            spark, [(item_id,) for item_id in item_ids], "item_id string"
        )

    require_one_to_one(build_items("ab"), build_items("ba"))
    with pytest.raises(KeyViolationError):
        require_one_to_one(build_items("ab"), build_items(other))


@pytest.mark.parametrize(
    ("heading", "month"),
    [
        ("venta_setiembre_2024", date(2024, 9, 30)),
        (" VENTA_Febréro_2024", date(2024, 2, 29)),
        ("venta_2024_10", date(2024, 10, 31)),
        ("venta_2024_13", None),
        ("venta_total_2024", None),
        ("venta_proyecto", None),
    ],
)
def test_parses_month_headers(heading, month):
    assert sheets.parse_month_header(heading) == month


@pytest.mark.parametrize(
    ("headings", "complaint"),
    [
        (["venta_2024_01"], "sheet.item_id"),
        (["item_id", "venta_total_2024"], "no month column"),
        (["item_id", "venta_2024_01", "venta_enero_2024"], "same month"),
    ],
)
def test_unpivot_rejects_invalid_sheet_schema(spark, headings, complaint):
    sheet_df = spark.range(1).selectExpr(
        "id AS row_no", *[f"'1' AS {heading}" for heading in headings]
    )
    with pytest.raises(SchemaError, match=complaint):
        sheets.unpivot_sheet(sheet_df)


def test_offsetting_sheet_quantities_sum_to_exactly_zero(spark):
    sheet_df = create_local_df(
        spark,
        [("a", "0.1"), ("a ", "0.2"), ("a", "-0.3")],
        "item_id string, `Venta_Énero_2024` string",
    )
    assert collect_sorted_tuples(sheets.build_sheet_history(sheet_df)) == [("a", [0])]


def test_missing_month_column_becomes_null_in_series(spark):
    sheet_df = create_local_df(
        spark,
        [("a", "3", "1")],
        "item_id string, venta_2024_03 string, venta_2024_01 string",
    )
    assert collect_sorted_tuples(sheets.build_sheet_history(sheet_df)) == [
        ("a", [1, None, 3])
    ]


def test_peak_ties_use_earliest_calendar_month_and_ratios_require_positive_denominator(
    spark,
):
    # The series start in August 2024, so the third month is October and the eighth is March.
    tied = [0, 0, 6, 0, 0, 0, 0, 2] + [0] * 6 + [2, 0, 0, 0, 0, 6, 0, 0, 0, 0]
    returned = [0] * 12 + [-5] + [0] * 10 + [3]
    features_df = with_growth_features(
        history(spark, {"tied": tied, "returned": returned}), date(2026, 7, 31)
    )
    feature_cols = [
        "peak_month_no",
        "growth_pct",
        "recent_share",
        "top_3_share",
        "seasonality_index",
    ]
    assert collect_sorted_tuples(features_df.select("item_id", *feature_cols)) == [
        ("returned", 7, None, None, None, None),
        ("tied", 3, 200, 6 / 16, 14 / 16, pytest.approx(6)),
    ]
