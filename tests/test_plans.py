"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, input_file_name, isnotnull

from sparecast.operators import density, labels, master, purchasing, sales
from sparecast.operators.demand import build_demand_history
from sparecast.operators.ledger import SALES, build_signed_ledger
from sparecast.operators.ranking import rank_globally
from sparecast.queries import demand, forecasting, inventory, trade
from sparecast.queries.context import DEFAULT_SETTINGS, create_planning
from sparecast.sources import buckets
from tests.builders import collect_sorted_tuples


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so queries are planned as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def explained(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "query",
    [
        inventory.brand_priority,
        inventory.abc_classes,
        inventory.supply_types,
        forecasting.forecast_purchase_needs,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_row_wise_udfs(
    spark, awkward_dir, executed_plans, query
):
    query(spark, awkward_dir).collect()
    plans = executed_plans()
    assert "erp_lines" in plans
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plans)


def test_global_ranking_uses_range_partitioning_without_window(spark, executed_plans):
    rank_globally(
        spark.range(100).selectExpr("id", "id % 7 AS amount"), ["amount", "id"]
    ).collect()
    plans = executed_plans()
    assert "rangepartitioning" in plans
    assert "Window" not in plans


def test_cumulative_share_runs_in_jvm_with_window_partitioned_by_range(
    spark, awkward_dir, executed_plans
):
    inventory.abc_classes(spark, awkward_dir).collect()
    plans = executed_plans()
    assert set(re.findall(r"windowspecdefinition\((\w+)#\d+, _row", plans)) == {
        "_range"
    }
    assert not re.search("Arrow|Python|Pandas|SinglePartition", plans)


@pytest.mark.parametrize(
    "query",
    [demand.behaviour_classes, forecasting.item_model_metrics],
)
def test_series_transformations_add_no_shuffle(spark, awkward_dir, explained, query):
    # One shuffle per side of two joins: lines with headers, and aggregates with articles.
    assert explained(query(spark, awkward_dir)).count("Exchange") == 4


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, explained):
    plan = explained(demand.monthly_demand(spark, awkward_dir), "formatted")
    assert "EqualTo(cancelled,N), GreaterThanOrEqual(doc_date,2024-01-01)" in plan
    assert (
        "ReadSchema: struct<doc_id:bigint,doc_type:string,item_id:string,qty:decimal(18,4)>"
        in plan
    )
    assert "ReadSchema: struct<item_id:string>" in plan


def test_scans_prune_document_type_partitions(spark, awkward_dir, tmp_path, explained):
    erp = create_planning(spark, awkward_dir, DEFAULT_SETTINGS).erp
    for name in ("erp_documents", "erp_lines"):
        erp.table(name).write.partitionBy("doc_type").parquet(
            str(tmp_path / f"{name}.parquet")
        )
    order_sizes_df = trade.purchase_order_sizes(spark, str(tmp_path))
    assert (
        len(
            re.findall(
                "PartitionFilters: .*= purchase_order",
                explained(order_sizes_df, "formatted"),
            )
        )
        == 2
    )
    assert collect_sorted_tuples(order_sizes_df) == collect_sorted_tuples(
        trade.purchase_order_sizes(spark, awkward_dir)
    )


def test_distinct_counts_avoid_expand_operator(spark, awkward_dir, explained):
    assert "Expand" not in explained(trade.sales_metrics(spark, awkward_dir))


@pytest.mark.parametrize("query", [trade.top_customers, trade.top_sellers])
def test_top_n_applies_partial_group_limit_before_shuffle(
    spark, awkward_dir, explained, query
):
    plan = explained(query(spark, awkward_dir))
    _, pre_limit_plan = re.split(
        r"Exchange hashpartitioning\(item_id#\d+, \d+\).*\n.*WindowGroupLimit.*Partial",
        plan,
    )
    assert "Window" not in pre_limit_plan
    assert len(re.findall(r"FileScan parquet \[doc_id[^\]]*item_id", plan)) == 1


def test_bucketed_sales_avoid_shuffle_and_split_hot_item_across_files(
    spark, awkward_dir, explained
):
    sales_by_item = create_planning(
        spark, awkward_dir, DEFAULT_SETTINGS
    ).sales_by_item()
    plan = explained(
        master.build_sales_facts(sales_by_item.ordinary, DEFAULT_SETTINGS.calendar)
    )
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 4

    counts_per_file = (
        sales_by_item.hot.groupBy("item_id", input_file_name()).count().collect()
    )
    assert len({row.item_id for row in counts_per_file}) == 1 < len(counts_per_file)
    assert sales_by_item.ordinary.where(
        col("item_id") == counts_per_file[0].item_id
    ).isEmpty()
    assert (
        sales_by_item.ordinary.select(input_file_name()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert not spark.catalog.listTables()


def test_distinct_invoice_count_scales_buckets_with_line_count(
    spark, awkward_dir, explained, monkeypatch
):
    planning = create_planning(spark, awkward_dir, DEFAULT_SETTINGS)
    line_count = planning.lines.where(
        col("doc_type").isin(*SALES) & isnotnull("item_id")
    ).count()
    monkeypatch.setattr(buckets, "_ROWS_PER_BUCKET", -(-line_count // 11))
    items_df = planning.erp.table("articles").select("item_id")
    history_df = planning.with_history(items_df, count_invoices=True)
    _, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(item_id#\d+, lane#\d+L, 11\)",
        explained(history_df),
    )
    assert "Aggregate" not in pre_shuffle_plan
    assert planning.sales_buckets().lanes

    ledger_df = planning.ledger(start=DEFAULT_SETTINGS.calendar.first_day)
    assert collect_sorted_tuples(history_df) == collect_sorted_tuples(
        build_demand_history(
            items_df, ledger_df, DEFAULT_SETTINGS.calendar, count_invoices=True
        )
    )


def test_item_master_joins_each_line_type_to_headers_once(
    spark, awkward_dir, executed_plans
):
    create_planning(spark, awkward_dir, DEFAULT_SETTINGS).item_master().collect()
    # One scan each for sales, purchases, orders and receipts.
    assert (
        len(
            re.findall(
                r"ReadSchema: struct<doc_id[^>]*(item_id|base_type)", executed_plans()
            )
        )
        == 4
    )


def test_density_cluster_labelling_does_not_shuffle_items_by_region(spark, explained):
    items_df = spark.range(60).selectExpr(
        "string(id) AS item_id", "id / 100 AS x", "id % 7 / 100 AS y"
    )
    clustered_df = density.with_density_clusters(items_df, ["x", "y"], 1, 5)
    assert "hashpartitioning(region" not in explained(clustered_df)
    assert collect_sorted_tuples(clustered_df.groupBy("density_cluster").count()) == [
        (0, 60)
    ]


class TestSkewedJoins:
    """Joins prone to skew must split a hot key (a third of all rows) across multiple tasks."""

    @pytest.fixture
    def is_split(self, explained):
        return lambda df: len(df.toArrow()) > 0 and "skew=true" in explained(df)

    def test_splits_skewed_document_key_even_in_external_session(
        self, spark, hot_rows, is_split
    ):
        spark.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
        create_planning(spark, "unused", DEFAULT_SETTINGS)
        doc_date = date(2026, 1, 1)
        common_exprs = [
            "'sales_invoice' AS doc_type",
            f"DATE '{doc_date}' AS doc_date",
            "'N' AS cancelled",
        ]
        headers_df = spark.range(60_000).selectExpr(
            *common_exprs,
            "id AS doc_id",
            "string(id) AS partner_id",
            "'' AS partner_name",
            "id AS seller_id",
        )
        lines_df = hot_rows.selectExpr(
            *common_exprs,
            "key AS doc_id",
            "id AS line_no",
            "string(id) AS item_id",
            "1 AS qty",
        )
        assert is_split(
            sales.compute_sales_metrics(
                build_signed_ledger(headers_df, lines_df, SALES, doc_date, doc_date)
            )
        )

    def test_splits_skewed_order_line_key(self, spark, hot_rows, is_split):
        orders_df = spark.range(60_000).selectExpr(
            "id AS order_id",
            "id % 2 AS order_line_no",
            "'a' AS item_id",
            "DATE '2026-01-01' AS ordered_on",
        )
        receipts_df = hot_rows.selectExpr(
            "key AS order_id",
            "key % 2 AS order_line_no",
            "id AS receipt_id",
            "0 AS line_no",
            "DATE '2026-02-01' AS receipt_date",
        )
        assert is_split(
            purchasing.lead_times(purchasing.deliveries(receipts_df, orders_df))
        )
