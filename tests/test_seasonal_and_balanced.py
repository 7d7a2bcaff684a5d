from dataclasses import replace

import pytest

from sparecast.cli import main
from sparecast.errors import ConfigurationError
from sparecast.frames import create_local_df
from sparecast.operators import balanced_choice
from sparecast.queries import forecasting
from sparecast.queries.context import DEFAULT_SETTINGS
from sparecast.queries.statements import load_sql_statements
from tests.builders import history, split, collect_sorted_tuples
from tests.comparison import assert_same_table, run_sql

SEASONAL_PATTERN = [0, 0.1, 3, 8, 20, 41, 17, 6, 2, 0, 0, 1]


def test_seasonal_forecast_requires_24_training_months(spark, awkward_dir):
    with pytest.raises(ConfigurationError, match="24 training months, not 23"):
        forecasting.seasonal_forecast(
            spark, awkward_dir, replace(DEFAULT_SETTINGS, horizon=8)
        )


def test_most_accurate_model_is_not_selected_if_it_always_stocks_out(spark):
    rows = [
        ("a", 0, "never buys", [0, 0, 0, 8], [0, 0, 0, 0]),
        ("a", 0, "steady", [0, 0, 0, 8], [2, 2, 2, 2]),
        ("b", 1, "never buys", [0, 0, 0, 0], [0, 0, 0, 0]),
        ("b", 1, "steady", [0, 0, 0, 0], [0, 0, 0, 0]),
    ]
    schema = "item_id string, cluster int, model string, actual array<double>, forecast array<long>"
    metrics_df = balanced_choice.compute_item_metrics(
        create_local_df(spark, rows, schema), "cluster"
    )
    scores_df = balanced_choice.balanced_scores(metrics_df, "cluster")
    assert collect_sorted_tuples(
        scores_df.select(
            "cluster",
            "model",
            *balanced_choice.SELECTION_METRICS,
            "rank_sum",
            "is_best",
        )
    ) == [
        (0, "never buys", 100, 2, 4, 2, 4, 0.25, 0, 11, False),
        (0, "steady", 150, 3, pytest.approx(12**0.5), 0, 0, 0, 0, 9, True),
        (1, "never buys", None, 0, 0, 0, 0, 0, 0, 7, True),
        (1, "steady", None, 0, 0, 0, 0, 0, 0, 7, False),
    ]


def test_balanced_selection_matches_sql_given_same_cluster_assignments(
    spark, awkward_dir, store
):
    date_args = [
        "--history-start",
        "2024-01-01",
        "--run-date",
        "2026-07-18",
        "--horizon",
        "6",
    ]
    assert (
        main(
            [
                "balanced-selection",
                "--input",
                awkward_dir,
                "--output",
                store.location,
                *date_args,
            ],
            spark,
        )
        == 0
    )
    snapshot = store.load("balanced_selection", DEFAULT_SETTINGS.calendar.run_date)
    statements = load_sql_statements()
    ctes = f"""WITH item_clusters AS (SELECT item_id, cluster FROM '{snapshot.location("selection")}/*.parquet'),
        scores AS ({statements["balanced_scores"]})"""
    assert_same_table(
        snapshot.table("scores"), run_sql(f"{ctes} FROM scores", awkward_dir)
    )

    selection_sql = f"""{ctes}
        SELECT item_id, cluster, model, {", ".join(f"s.{name}" for name in balanced_choice.SELECTION_METRICS)},
               rank_sum, actual_total, forecast_total
        FROM (SELECT item_id FROM ({statements["forecast_eligibility"]}) WHERE eligible)
        LEFT JOIN item_clusters USING (item_id)
        LEFT JOIN (FROM scores WHERE is_best) s USING (cluster)
        LEFT JOIN ({statements["item_model_metrics"]}) USING (item_id, model)"""
    assert_same_table(snapshot.table("selection"), run_sql(selection_sql, awkward_dir))
    assert snapshot.table("scores").count() == 4 * 6
