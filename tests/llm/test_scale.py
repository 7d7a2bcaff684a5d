"""Tests for invariants that all operators must satisfy on empty and heavily skewed input."""

import inspect

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from sparecast.llm import queries, storage
from sparecast.llm.line_dedup import dedup_lines
from sparecast.llm.near_dedup import duplicate_classes
from sparecast.llm.tables import REQUIRED_COLUMNS
from sparecast.llm.url_filter import classify_urls

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_empty_results(spark, corpus_dir, tmp_path, query):
    for name in REQUIRED_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def max_shuffle_rows_per_task(spark, job_group):
    sc, max_rows = spark.sparkContext, 0
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if (
            tracker.getStageInfo(stage)
            and (summary := status_store.taskSummary(stage, 0, quantiles)).isDefined()
        ):
            max_rows = max(
                max_rows, summary.get().shuffleReadMetrics().readRecords().head()
            )
    return max_rows


@pytest.mark.parametrize(
    ("operator", "hot", "expected"),
    [
        (dedup_lines, "n_removed = 1", 20_000),
        (duplicate_classes, "class_size = 20001", 20_001),
        (
            lambda pages: classify_urls(pages, col("key") == 0),
            "verdict = 'block'",
            20_000,
        ),
    ],
)
def test_hot_key_is_not_shuffled_to_one_task_when_broadcast_is_disabled(
    spark, hot_rows, monkeypatch, request, operator, hot, expected
):
    monkeypatch.setattr(storage, "BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.files.minPartitionNum", "8")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.minPartitionNum"))
    spark.sparkContext.setJobGroup(request.node.name, "")
    request.addfinalizer(spark.sparkContext._jsc.clearJobGroup)

    near_duplicate_expr = "concat(array_join(sequence(100, 140), ' '), ' ', key)"
    skewed_df = hot_rows.where("key % 10 = 0").selectExpr(
        "id AS doc_id",
        "key",
        f"if(key <= 10, {near_duplicate_expr}, md5(string(key))) AS text",
        "'x://' || key AS url",
    )
    assert storage.materialize_table(operator(skewed_df)).where(hot).count() == expected
    assert 0 < max_shuffle_rows_per_task(spark, request.node.name) < 20_000
