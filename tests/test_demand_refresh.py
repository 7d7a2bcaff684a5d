"""An incrementally refreshed demand table must match a full load, however its source documents have changed."""

import re
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from sparecast.frames import create_local_df
from sparecast.jobs.demand_refresh import DemandTable, refresh_demand
from sparecast.operators import changes
from sparecast.operators.demand import aggregate_monthly_demand
from sparecast.queries.context import DEFAULT_SETTINGS, create_planning
from sparecast.sources import tables
from tests.builders import collect_sorted_tuples, write_tables

OLD_MONTH = date(2024, 1, 31)
JANUARY = date(2026, 1, 31)
MARCH = date(2026, 3, 31)
OLD_INVOICE = {"doc_id": 1, "doc_date": OLD_MONTH}
INVOICE = {"doc_id": 9_000}
LATE_INVOICE = {"doc_id": 9_001}
CREDIT_NOTE = {"doc_id": 1, "doc_type": "sales_credit"}
CANCELLED = {"cancelled": "Y"}
LINES = [
    {"doc_id": 1, "qty": 0.1},
    {"doc_id": 1, "qty": 0.2, "line_no": 1},
    {"doc_id": 1, "qty": 50, "line_no": 2, "item_id": None},
    {"doc_id": 9_000, "qty": 10},
    {"doc_id": 9_001, "qty": 5},
    {"doc_id": 9_001, "qty": None, "line_no": 1, "item_id": "b"},
    {"doc_id": 1, "qty": 4, "doc_type": "sales_credit"},
]


@pytest.fixture
def extract(spark, tmp_path):
    """Return a factory that writes a new ERP snapshot and creates its planning context."""
    snapshot_ids = count()

    def create_extract(*documents, lines=LINES):
        extract_dir = write_tables(
            tmp_path / f"erp{next(snapshot_ids)}",
            erp_documents=documents,
            erp_lines=lines,
        )
        return create_planning(spark, extract_dir, DEFAULT_SETTINGS)

    return create_extract


@pytest.fixture
def table(spark, tmp_path, extract):
    demand_table = DemandTable(spark, str(tmp_path / "demand"))
    assert refresh_demand(extract(OLD_INVOICE, INVOICE, CREDIT_NOTE), demand_table)
    return demand_table


def assert_matches_full_load(table, planning):
    expected_df = aggregate_monthly_demand(planning.ledger())
    assert collect_sorted_tuples(
        table.read().where("line_count <> 0 OR qty <> 0").select(expected_df.columns)
    ) == collect_sorted_tuples(expected_df)


def test_retracts_cancelled_invoice_and_credit_note_idempotently(
    table, extract, tmp_path
):
    updated_planning = extract(
        OLD_INVOICE | CANCELLED, INVOICE, LATE_INVOICE, CREDIT_NOTE | CANCELLED
    )
    assert refresh_demand(updated_planning, table)
    files_before = set((tmp_path / "demand").rglob("*"))
    assert not refresh_demand(updated_planning, table)
    assert set((tmp_path / "demand").rglob("*")) == files_before

    assert_matches_full_load(table, updated_planning)
    assert collect_sorted_tuples(table.read()) == [
        ("a", OLD_MONTH, 0.3, 0, 0.3, 0, 0, True),
        ("a", JANUARY, 6, 5, -4, 15, 2, True),
        ("b", JANUARY, None, 0, 0, 0, 1, False),
    ]
    assert collect_sorted_tuples(table.retractions().drop("doc_date")) == [
        (2, "sales_credit", 1, 1, 1, -4),
        (2, "sales_invoice", 1, 1, 2, 0.3),
    ]


def test_refresh_handles_deleted_reinserted_and_redated_document(
    table, extract, monkeypatch
):
    monkeypatch.setattr(tables, "_MAX_FRAGMENTS", 2)
    corrected_lines = [{"doc_id": 9_000, "qty": 7, "item_id": "b"}]
    for planning in (
        extract(lines=[]),
        extract(INVOICE, lines=corrected_lines),
        extract(INVOICE | {"doc_date": MARCH}, lines=corrected_lines),
    ):
        assert refresh_demand(planning, table)
        assert_matches_full_load(table, planning)


def test_cancellation_skips_line_scan_and_rewrites_only_affected_partition(
    table, extract, executed_plans
):
    executed_plans()
    refresh_demand(extract(OLD_INVOICE | CANCELLED, INVOICE, CREDIT_NOTE), table)
    assert not re.search("Location: .*erp_lines", executed_plans())
    assert {Path(file).parts[-3:-1] for file in table.read().inputFiles()} == {
        ("v00000001", "period=2026-01"),
        ("v00000002", "period=2024-01"),
    }


def test_next_refresh_posts_pending_entries_after_failed_commit(
    table, extract, monkeypatch
):
    rows_before = collect_sorted_tuples(table.read())
    original_commit = tables.commit_version

    def fail_totals_commit(folder, manifest):
        if "totals" in Path(folder.location).parts:
            raise OSError("lost")
        return original_commit(folder, manifest)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(tables, "commit_version", fail_totals_commit)
        refresh_demand(extract(OLD_INVOICE, INVOICE | CANCELLED, CREDIT_NOTE), table)
    assert collect_sorted_tuples(table.read()) == rows_before

    latest_planning = extract(
        OLD_INVOICE, INVOICE | CANCELLED, LATE_INVOICE, CREDIT_NOTE
    )
    assert refresh_demand(latest_planning, table)
    assert_matches_full_load(table, latest_planning)


def test_net_changes_compares_only_changed_id_blocks(spark, monkeypatch):
    compared_blocks = []
    original_broadcast = changes.broadcast_if_small
    monkeypatch.setattr(
        changes,
        "broadcast_if_small",
        lambda df: compared_blocks.extend(collect_sorted_tuples(df))
        or original_broadcast(df),
    )
    logged_df = spark.range(100_000).selectExpr("id", "'old' AS state", "1 AS weight")
    retracted_df = create_local_df(
        spark,
        [(50_000, "other", 1), (50_000, "other", -1)],
        "id long, state string, weight int",
    )
    current_df = spark.range(1, 100_001).selectExpr(
        "id", "if(id = 5000, 'new', 'old') AS state"
    )
    changes_df = changes.compute_net_changes(
        current_df, logged_df.union(retracted_df), "id"
    )
    assert collect_sorted_tuples(changes_df) == [
        (0, "old", -1),
        (5_000, "new", 1),
        (5_000, "old", -1),
        (100_000, "old", 1),
    ]
    assert len(compared_blocks) == 3
