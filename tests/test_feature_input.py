"""Demand feature queries bucket by item before counting invoices, which bounds per-task memory."""

import re

import pytest

from sparecast.operators.sales import count_distinct_customers
from sparecast.queries import clustering, exports, profiling, stages
from sparecast.sources.buckets import Bucketing
from tests.builders import collect_sorted_tuples


class BucketingReached(Exception):
    """Raised to abort a query once it reaches the bucketing step."""


@pytest.mark.parametrize(
    "query",
    [
        profiling.approx_feature_quantiles,
        profiling.behaviour_class_profiles,
        stages.cluster_baseline_selection,
        clustering.cluster_count_sweep,
        clustering.cluster_model_reuse,
        clustering.cluster_summary,
        clustering.clustering_comparison,
        stages.clustering_input,
        exports.demand_profile_export,
        profiling.feature_box_summary,
        profiling.feature_correlations,
        profiling.feature_distributions,
        profiling.feature_histograms,
        profiling.feature_pruning,
        stages.item_clustering,
        clustering.pca_projection,
        profiling.power_transform_fit,
    ],
)
def test_sales_are_bucketed_by_item(spark, awkward_dir, monkeypatch, query):
    def abort_on_bucketing(bucketing, rows, spread_by, reduce):
        raise BucketingReached(f"{bucketing.key}, {spread_by}")

    monkeypatch.setattr(Bucketing, "deal", abort_on_bucketing)
    with pytest.raises(BucketingReached, match="item_id, doc_id"):
        query(spark, awkward_dir)


def test_customers_are_counted_once_when_hot_item_is_salted_across_buckets(
    spark, capsys
):
    ledger_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'hot', string(id % 100)) AS item_id",
        "if(id % 100 IN (0, 1), NULL, string(id % 7)) AS partner_id",
    )
    bucketing = Bucketing.of(ledger_df, "item_id")
    counts_df = count_distinct_customers(ledger_df, bucketing)
    counts_df.explain()
    _, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(item_id#\d+, lane", capsys.readouterr().out
    )
    assert "Aggregate" not in pre_shuffle_plan
    assert bucketing.lanes["hot"] > 1
    assert dict(collect_sorted_tuples(counts_df)) == {"hot": 7, "1": 0} | {
        str(item): 7 for item in range(3, 100, 2)
    }


@pytest.mark.parametrize(
    "query",
    [
        profiling.behaviour_class_profiles,
        stages.clustering_input,
        profiling.feature_correlations,
        profiling.feature_pruning,
    ],
)
def test_distinct_customer_count_uses_bucketing(spark, awkward_dir, monkeypatch, query):
    original_deal = Bucketing.deal

    def abort_on_customer_bucketing(*args):
        if "partner_id" in (bucketed_df := original_deal(*args)).columns:
            raise BucketingReached
        return bucketed_df

    monkeypatch.setattr(Bucketing, "deal", abort_on_customer_bucketing)
    with pytest.raises(BucketingReached):
        query(spark, awkward_dir)
