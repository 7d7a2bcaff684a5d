import math
import random
from datetime import date
from itertools import pairwise
from statistics import fmean

import pytest

from sparecast.config import StockPolicy
from sparecast.frames import create_local_df
from sparecast.operators import evaluation, intermittent
from sparecast.operators.stock_impact import aggregate_impact_by_model, stock_impact
from sparecast.queries import forecasting, sheets
from sparecast.queries.statements import load_sql_statements
from tests.builders import (
    collect_by_key,
    collect_column_by_key,
    history,
    split,
    collect_sorted_tuples,
)
from tests.comparison import run_sql


def smooth(values, alpha):
    level, loss = values[0], 0.0
    for value in values[1:]:
        loss += (value - level) ** 2
        level += alpha * (value - level)
    return level, loss


def find_best_level(values):
    trials = [smooth(values, alpha_pct / 100) for alpha_pct in range(10, 31)]
    return next(
        level
        for level, loss in trials
        if loss <= min(loss for _, loss in trials) * (1 + 1e-9)
    )


def reference_rates(series):
    """Compute each model's demand rate for a single series in plain Python."""
    sizes = [qty for qty in series if qty > 0]
    if not sizes:
        return dict.fromkeys(intermittent.MODELS, 0.0)
    intervals = [
        end - start
        for start, end in pairwise(
            [0, *(i for i, qty in enumerate(series, 1) if qty > 0)]
        )
    ]
    block_rates = [
        find_best_level(
            [
                sum(series[i : i + width])
                for i in range(len(series) % width, len(series), width)
            ]
        )
        / width
        for width in range(1, round(fmean(intervals)) + 1)
    ]
    croston = smooth(sizes, 0.1)[0] / smooth(intervals, 0.1)[0]
    return {
        "croston": croston,
        "croston_optimized": find_best_level(sizes) / find_best_level(intervals),
        "croston_sba": 0.95 * croston,
        "dummy_mean_24": fmean(series[-24:]),
        "imapa": fmean(block_rates),
        "tsb": smooth(sizes, 0.1)[0]
        * smooth([float(qty > 0) for qty in series], 0.1)[0],
    }


def reference_forecasts(series):
    return {
        model: math.ceil(round(rate, 9))
        for model, rate in reference_rates(series).items()
    }


def generate_series(num_months):
    rng = random.Random(3)
    random_series = {
        f"drawn{n}": [
            rng.choice([0.1, 1, 2, 7, 300]) * (rng.random() < n / 60)
            for _ in range(num_months)
        ]
        for n in range(60)
    }
    return random_series | {
        "only first": [5] + [0] * (num_months - 1),
        "only last": [0] * (num_months - 1) + [5],
        "flat": [13] * num_months,
    }


@pytest.mark.parametrize("months", [1, 25])
def test_rates_match_reference_implementation(spark, months):
    series = generate_series(months)
    rates_df = history(spark, series)
    for with_model in (
        intermittent.with_croston,
        intermittent.with_optimized_croston,
        intermittent.with_imapa,
        intermittent.with_tsb,
        intermittent.with_trailing_mean,
    ):
        rates_df = with_model(rates_df)
    for item_id, row in collect_by_key(rates_df).items():
        actual = {model: row[model] for model in intermittent.MODELS}
        assert actual == pytest.approx(reference_rates(series[item_id]))


def test_reference_implementation_matches_worked_example():
    lumpy_series = [
        0,
        4,
        0,
        0,
        0,
        10,
        0,
        2,
        0,
        0,
        0,
        0,
        0,
        6,
        0,
        0,
        0,
        30,
        0,
        0,
        1,
        0,
        0,
        0,
    ]
    assert list(reference_rates(lumpy_series).values()) == pytest.approx(
        [2.3581, 1.8684, 2.2402, 2.2083, 1.933, 1.3177], abs=5e-5
    )


def test_constant_series_forecast_ignores_holdout_values(spark):
    backtest_df = intermittent.run_holdout_backtest(
        history(spark, {"a": [13] * 25 + [900] * 6}), split(31, 6)
    )
    assert collect_column_by_key(backtest_df, "forecast", key="model") == dict.fromkeys(
        intermittent.MODELS, [13] * 6
    )


def build_backtest(spark, *rows):
    return create_local_df(
        spark,
        rows,
        "item_id string, model string, actual array<double>, forecast array<bigint>",
    )


def test_monthly_errors_cancel_in_totals_but_not_in_monthly_metrics(spark):
    backtest_df = build_backtest(spark, ("a", "m", [0, 4, 0, 0, 2, 0], [1] * 6))
    assert evaluation.with_horizon_totals(backtest_df).first().direction == "exact"
    metrics = evaluation.with_monthly_metrics(backtest_df).first()
    actual = (metrics.mae, metrics.rmse, metrics.mape, metrics.wape)
    assert actual == pytest.approx((1.3333, 1.5275, 62.5, 133.3333), abs=1e-4)


def test_model_ties_are_broken_by_rmse_then_forecast_then_name(spark):
    backtest_df = build_backtest(
        spark,
        *(
            ("by rmse", model, [0.1, 4.1], [units] * 2)
            for model, units in [("a", 1), ("b", 2), ("c", 4)]
        ),
        *(
            ("by forecast", model, [0, 3], [units] * 2)
            for model, units in [("a", 2), ("b", 1)]
        ),
        *(
            ("by name", model, [0, 0], [units] * 2)
            for model, units in [("c", 0), ("b", 0), ("a", 1)]
        ),
    )
    assert set(
        collect_column_by_key(
            evaluation.best_model_per_item(backtest_df), "model"
        ).values()
    ) == {"b"}


def test_overflow_in_one_series_does_not_fail_other_series(spark):
    backtest_df = intermittent.run_holdout_backtest(
        history(spark, {"typo": [1e300, 0] * 6, "a": [2] * 12}), split(12, 6)
    )
    assert collect_column_by_key(
        evaluation.best_model_per_item(backtest_df), "forecast_total"
    ) == {"typo": None, "a": 12}


def test_positive_forecast_for_zero_demand_ranks_as_infinite_wape(spark):
    backtest_df = build_backtest(
        spark, ("a", "m", [0], [1]), ("b", "m", [2], [1]), ("c", "n", [0], [0])
    )
    summary_df = evaluation.winner_summary(
        evaluation.best_model_per_item(backtest_df), horizon=1
    )
    actual = collect_sorted_tuples(
        summary_df.select("model", "infinite_items", "mean_wape", "median_wape")
    )
    assert actual == [("m", 1, 50, None), ("n", 0, 0, 0)]


def test_walk_forward_matches_holdout_backtest_at_same_origin(spark):
    base_split = split(31, 7)
    history_df = history(spark, generate_series(31))
    walk_forward_df = intermittent.walk_forward(history_df, base_split)
    for horizon in (7, 6, 1):
        holdout_split = split(31, horizon)
        holdout_df = evaluation.explode_backtest(
            intermittent.run_holdout_backtest(history_df, holdout_split),
            holdout_split.test_months,
        )
        expected_df = holdout_df.where(holdout_df.month == holdout_split.test_months[0])
        assert collect_sorted_tuples(
            walk_forward_df.where(f"train_months = {31 - horizon}").select(
                *expected_df.columns
            )
        ) == collect_sorted_tuples(expected_df)


def test_tracking_signals_and_monthly_scores_match_worked_example(spark):
    backtest_df = build_backtest(spark, ("a", "m", [2, 5, 1, 0], [2] * 4))
    monthly_df = evaluation.explode_backtest(backtest_df, split(5, 4).test_months)
    signals_df = (
        evaluation.with_tracking_signal(monthly_df)
        .orderBy("month")
        .select("cumulative_error", "tracking_signal")
    )
    assert signals_df.collect() == [(0, None), (3, 2), (2, 1.5), (0, 0)]
    assert collect_sorted_tuples(evaluation.score_monthly_forecasts(monthly_df)) == [
        ("m", 75, 1.5, math.sqrt(3.5), 0)
    ]


def test_unmet_demand_is_not_backordered_and_stock_carries_over(spark):
    backtest_df = build_backtest(
        spark, ("a", "m", [5, 0, 5, 1], [2] * 4), ("b", "m", [0], [1])
    )
    priced_df = backtest_df.selectExpr(
        "*", "if(item_id = 'a', 10, NULL) AS last_purchase_price"
    )
    impact_df = stock_impact(priced_df, StockPolicy(markup=2))
    assert collect_sorted_tuples(impact_df) == [
        ("a", "m", 2, 4, 7 / 11, 1, 80, 10),
        ("b", "m", 0, 0, None, 1, 0, 0),
    ]
    assert collect_sorted_tuples(aggregate_impact_by_model(impact_df)) == [
        ("m", 2, 2, 4, 2, 80, 10)
    ]


def test_stockout_occurs_only_when_forecast_exceeds_available_stock(spark):
    items_df = history(spark, {"a": [10] * 31}).selectExpr(
        "*", "'tsb' AS model", "explode(array(-1d, 20d, 60d)) AS available"
    )
    needs_df = intermittent.compute_purchase_needs(items_df, split(6, 1).months).select(
        "available", "shortfall", "stockout_month"
    )
    assert collect_sorted_tuples(needs_df) == [
        (-1, 61, date(2024, 1, 31)),
        (20, 40, date(2024, 3, 31)),
        (60, 0, None),
    ]


def test_sheet_model_selection_matches_reference_implementation(spark, awkward_dir):
    expected = {}
    for row in run_sql(
        load_sql_statements()["series_completeness"], awkward_dir
    ).to_pylist():
        series = [max(qty or 0, 0) for qty in row["series"]]
        expected[row["item_id"]] = min(
            (
                sum(abs(qty - units) for qty in series[-6:]),
                sum((qty - units) ** 2 for qty in series[-6:]),
                units,
                model,
            )
            for model, units in reference_forecasts(series[:-6]).items()
        )[-1]
    assert (
        collect_column_by_key(sheets.sheet_model_selection(spark, awkward_dir), "model")
        == expected
    )


def test_purchase_needs_refit_best_model_on_full_history(spark, awkward_dir):
    statements = load_sql_statements()
    best_models = {
        row["item_id"]: row["model"]
        for row in run_sql(statements["best_model_per_item"], awkward_dir).to_pylist()
    }
    matrix = run_sql(statements["demand_matrix_export"], awkward_dir).to_pylist()
    series_by_item = {row["item_id"]: list(row.values())[3:] for row in matrix}
    assert collect_column_by_key(
        forecasting.forecast_purchase_needs(spark, awkward_dir), "monthly_forecast"
    ) == {
        item_id: reference_forecasts(series_by_item[item_id])[model]
        for item_id, model in best_models.items()
    }
