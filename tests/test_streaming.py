"""Each stream must converge to the batch result, regardless of arrival order or where it is interrupted."""

import re
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sparecast.errors import ConfigurationError
from sparecast.jobs.demand_refresh import DemandTable, refresh_demand
from sparecast.jobs.visit_log import VisitLog
from sparecast.operators import purchasing
from sparecast.operators.demand import aggregate_monthly_demand
from sparecast.operators.visits import count_monthly_visits
from sparecast.queries.context import DEFAULT_SETTINGS, create_planning
from sparecast.queries.statements import load_sql_statements
from sparecast.sources import tables
from sparecast.sources.erp import ErpSource
from sparecast.streaming.alerts import AlertLog, start_reorder_alerts
from sparecast.streaming.batches import StreamOptions
from sparecast.streaming.demand import DemandLog, start_monthly_demand
from sparecast.streaming.lead_times import DeliveryLog, start_lead_times
from sparecast.streaming.visits import start_visit_log
from tests.builders import build_arrow_table, write_tables
from tests.comparison import assert_same_table, run_sql

STATEMENTS = load_sql_statements()


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "progress"))


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table as three files, stopping the job after the first and injecting a failure during the second."""

    def stream_table(table_name, start_query, commits_before_crash=1):
        rows = pq.read_table(Path(awkward_dir, f"{table_name}.parquet"))
        chunk_size = rows.num_rows // 3 + 1
        input_dir = tmp_path / "inbox" / f"{table_name}.parquet"
        input_dir.mkdir(parents=True)
        original_commit = tables.commit_version
        commit_counter = count(1)

        def run_stream():
            start_query(
                ErpSource(spark, str(input_dir.parent)).stream(
                    table_name, files_per_batch=1
                )
            ).awaitTermination()

        def commit_and_crash(*args):
            original_commit(*args)
            if next(commit_counter) == commits_before_crash:
                raise OSError("lost")

        pq.write_table(rows.slice(2 * chunk_size), input_dir / "0.parquet")
        run_stream()
        pq.write_table(rows.slice(0, chunk_size), input_dir / "1.parquet")
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patched.setattr(tables, "commit_version", commit_and_crash)
            run_stream()
        pq.write_table(rows.slice(chunk_size, chunk_size), input_dir / "2.parquet")
        run_stream()

    return stream_table


def test_visit_log(spark, awkward_dir, tmp_path, feed, options):
    log = VisitLog(spark, str(tmp_path / "log"))
    feed("visit_forms", lambda forms: start_visit_log(forms, log, options))
    accepted = log.accepted.read()
    rejected = log.rejected.read()
    assert_same_table(accepted, run_sql(STATEMENTS["visit_log_append"], awkward_dir))
    assert_same_table(
        count_monthly_visits(accepted, rejected),
        run_sql(STATEMENTS["stream_visit_log"], awkward_dir),
    )
    assert {row.reason for row in rejected.collect()} == {
        "missing_comment",
        "blank_comment",
    }


@pytest.mark.parametrize("commits_before_crash", [1, 5])
def test_monthly_demand(
    spark, awkward_dir, tmp_path, feed, options, monkeypatch, commits_before_crash
):
    monkeypatch.setattr(tables, "_MAX_FRAGMENTS", 1)
    planning = create_planning(spark, awkward_dir, DEFAULT_SETTINGS)
    log = DemandLog(spark, str(tmp_path / "demand"))
    feed(
        "erp_lines",
        lambda lines: start_monthly_demand(lines, planning, log, options),
        commits_before_crash,
    )
    assert_same_table(
        log.read(), run_sql(STATEMENTS["stream_monthly_demand"], awkward_dir)
    )


def test_tombstones_evict_pending_receipts_and_unchanged_backlog_is_not_rewritten(
    spark, tmp_path, options
):
    def make_order(doc_id, **overrides):
        return {"doc_id": doc_id, "doc_type": "purchase_order", **overrides}

    def make_receipt_lines(doc_id, *order_ids):
        common_fields = {
            "doc_id": doc_id,
            "doc_type": "goods_receipt",
            "base_type": 22,
            "base_line_no": 0,
        }
        return [
            common_fields | {"line_no": order_id, "base_doc_id": order_id}
            for order_id in order_ids
        ]

    active_id, cancelled_id, service_id, missing_id = range(4)
    headers = [
        make_order(n, created_date=date(2026, 1, 5), cancelled="NYNN"[n])
        for n in range(4)
    ]
    headers += [{"doc_id": doc_id, "doc_type": "goods_receipt"} for doc_id in (1, 2)]
    planning = create_planning(
        spark, write_tables(tmp_path / "fixed", erp_documents=headers), DEFAULT_SETTINGS
    )
    batches = [
        make_receipt_lines(1, active_id, cancelled_id, service_id, missing_id),
        [
            make_order(active_id),
            make_order(cancelled_id),
            make_order(service_id, item_id=None),
        ],
        make_receipt_lines(2, cancelled_id, service_id),
    ]
    (tmp_path / "erp_lines.parquet").mkdir()
    log = DeliveryLog(spark, str(tmp_path / "log"))
    backlogs = []
    for batch_id, lines in enumerate(batches):
        pq.write_table(
            build_arrow_table("erp_lines", lines),
            tmp_path / "erp_lines.parquet" / f"{batch_id}.parquet",
        )
        start_lead_times(
            ErpSource(spark, str(tmp_path)).stream("erp_lines"), planning, log, options
        ).awaitTermination()
        backlogs.append(log.waiting.read())
    assert [sorted(row.order_id for row in df.collect()) for df in backlogs] == [
        [0, 1, 2, 3],
        [missing_id],
        [missing_id],
    ]
    assert backlogs[1].inputFiles() == backlogs[2].inputFiles()
    assert [
        (row.order_id, row.days)
        for row in log.read(DEFAULT_SETTINGS.calendar).collect()
    ] == [(active_id, 10)]


@pytest.mark.parametrize("commits_before_crash", [2, 3])
def test_reorder_alerts(
    spark, awkward_dir, tmp_path, feed, options, monkeypatch, commits_before_crash
):
    monkeypatch.setattr(tables, "_MAX_FRAGMENTS", 1)
    planning = create_planning(spark, awkward_dir, DEFAULT_SETTINGS)
    alerts = AlertLog(spark, str(tmp_path / "alerts"))
    feed(
        "erp_lines",
        lambda lines: start_reorder_alerts(lines, planning, alerts, options),
        commits_before_crash,
    )
    assert_same_table(
        alerts.read(), run_sql(STATEMENTS["stream_reorder_alerts"], awkward_dir)
    )


def test_sales_return_clears_reorder_alert(spark, tmp_path, options):
    sale = {"doc_id": 1}
    credit = {"doc_id": 1, "doc_type": "sales_credit"}
    static_dir = write_tables(
        tmp_path / "fixed",
        articles=[{"item_id": "a", "brand_id": 1}],
        brands=[{"brand_id": 1, "brand": "X"}],
        brand_params=[{"row_no": 1, "brand": "X", "stocked": True}],
        warehouse_stock=[{"item_id": "a", "warehouse": "11", "on_hand": 1}],
        erp_documents=[sale, credit],
    )
    input_dir = tmp_path / "erp_lines.parquet"
    alerts = AlertLog(spark, str(tmp_path / "alerts"))
    input_dir.mkdir()
    decisions_per_batch = []
    for batch_id, line in enumerate([sale | {"qty": 48}, credit | {"qty": 1}]):
        pq.write_table(
            build_arrow_table("erp_lines", [line]), input_dir / f"{batch_id}.parquet"
        )
        lines = ErpSource(spark, str(tmp_path)).stream("erp_lines")
        start_reorder_alerts(
            lines, create_planning(spark, static_dir, DEFAULT_SETTINGS), alerts, options
        ).awaitTermination()
        decisions_per_batch.append([row.decision for row in alerts.read().collect()])
    assert decisions_per_batch == [["urgent_minimum"], []]


class TestALaterRunDate:
    """Rerunning on the same output with a later run date must match that date's batch result, even without new lines."""

    @pytest.fixture
    def runs(self, spark, awkward_dir):
        june_settings = replace(
            DEFAULT_SETTINGS,
            calendar=replace(DEFAULT_SETTINGS.calendar, run_date=date(2026, 6, 18)),
        )
        runs = [
            create_planning(spark, awkward_dir, settings)
            for settings in (june_settings, DEFAULT_SETTINGS)
        ]
        is_postdated = "created_date <= DATE '2026-06-18' AND doc_date BETWEEN DATE '2026-06-19' AND DATE '2026-07-18'"
        assert (
            not runs[0]
            .documents.where(
                f"doc_type = 'sales_invoice' AND cancelled = 'N' AND {is_postdated}"
            )
            .isEmpty()
        )
        return runs

    @pytest.mark.parametrize("first_entered_through", [None, date(2026, 6, 18)])
    def test_refresh(self, spark, runs, tmp_path, first_entered_through):
        table = DemandTable(spark, str(tmp_path))
        assert refresh_demand(runs[0], table, first_entered_through) and refresh_demand(
            runs[1], table
        )
        expected = aggregate_monthly_demand(runs[1].ledger()).drop("line_count")
        assert_same_table(table.read().select(*expected.columns), expected.toArrow())
        with pytest.raises(ConfigurationError, match="do not go back"):
            refresh_demand(runs[0], table)

    def test_monthly_demand(self, spark, runs, tmp_path, options):
        log = DemandLog(spark, str(tmp_path / "log"))
        for planning in runs:
            start_monthly_demand(
                planning.erp.stream("erp_lines"), planning, log, options
            ).awaitTermination()
            log.compact()
            assert_same_table(
                log.read(), aggregate_monthly_demand(planning.ledger()).toArrow()
            )
        with pytest.raises(ConfigurationError, match="do not go back"):
            start_monthly_demand(
                planning.erp.stream("erp_lines"), runs[0], log, options
            )

    def test_lead_times(self, spark, runs, tmp_path, options):
        log = DeliveryLog(spark, str(tmp_path / "log"))
        for planning in runs:
            start_lead_times(
                planning.erp.stream("erp_lines"), planning, log, options
            ).awaitTermination()
            receipts = purchasing.get_receipt_lines(
                planning.documents, planning.lines, *planning.calendar.window
            )
            expected = purchasing.deliveries(
                receipts, purchasing.select_order_lines(planning.ordered())
            )
            assert_same_table(log.read(planning.calendar), expected.toArrow())

    def test_reorder_alerts(self, spark, runs, tmp_path, options):
        log = AlertLog(spark, str(tmp_path / "log"))
        for planning in runs:
            start_reorder_alerts(
                planning.erp.stream("erp_lines"), planning, log, options
            ).awaitTermination()
            expected = (
                planning.stock_advice()
                .where("decision LIKE 'urgent%'")
                .select(*log.read().columns)
            )
            assert_same_table(log.read(), expected.toArrow())


@pytest.mark.parametrize(
    ("start", "log_type"),
    [
        (start_monthly_demand, DemandLog),
        (start_reorder_alerts, AlertLog),
        (start_lead_times, DeliveryLog),
    ],
)
def test_incremental_batch_pushes_down_header_and_order_id_filters(
    spark, tmp_path, options, executed_plans, start, log_type
):
    doc_types = ("sales_invoice", "purchase_order", "goods_receipt")
    headers = [
        {"doc_id": doc_id, "doc_type": doc_type}
        for doc_type in doc_types
        for doc_id in range(100)
    ]
    planning = create_planning(
        spark, write_tables(tmp_path / "fixed", erp_documents=headers), DEFAULT_SETTINGS
    )
    receipt = {
        "doc_id": 99,
        "doc_type": "goods_receipt",
        "base_type": 22,
        "base_doc_id": 7,
        "base_line_no": 0,
    }
    (tmp_path / "erp_lines.parquet").mkdir()
    for batch_id, lines in enumerate(
        [[line for line in headers if line["doc_id"] < 99], [{"doc_id": 99}, receipt]]
    ):
        executed_plans()
        pq.write_table(
            build_arrow_table("erp_lines", lines),
            tmp_path / "erp_lines.parquet" / f"{batch_id}.parquet",
        )
        log = log_type(spark, str(tmp_path / "log"))
        start(
            ErpSource(spark, str(tmp_path)).stream("erp_lines"), planning, log, options
        ).awaitTermination()
    pushed_filters = "".join(re.findall("PushedFilters: .*", executed_plans()))
    assert "GreaterThanOrEqual(doc_id,99), LessThanOrEqual(doc_id,99)" in pushed_filters
    assert (
        "GreaterThanOrEqual(order_id,7), LessThanOrEqual(order_id,7)" in pushed_filters
    ) == (log_type is DeliveryLog)


def test_hot_document_key_triggers_skew_join(
    spark, tmp_path, options, executed_plans, hot_rows
):
    planning = create_planning(spark, str(tmp_path), DEFAULT_SETTINGS)
    doc_type_expr = "'sales_invoice' AS doc_type"
    headers = spark.range(60_000).selectExpr(
        "id AS doc_id",
        doc_type_expr,
        "DATE '2026-01-01' AS doc_date",
        "'N' AS cancelled",
    )
    headers.write.parquet(str(tmp_path / "erp_documents.parquet"))
    lines = hot_rows.selectExpr("key AS doc_id", doc_type_expr, "string(id) AS item_id")
    lines.write.parquet(str(tmp_path / "erp_lines.parquet"))
    log = DemandLog(spark, str(tmp_path / "log"))
    start_monthly_demand(
        planning.erp.stream("erp_lines"), planning, log, options
    ).awaitTermination()
    assert "skew=true" in executed_plans()
