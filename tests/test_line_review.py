"""A stored demand table must reflect late-arriving, updated and deleted lines."""

from datetime import date
from itertools import count

import pytest

from sparecast.errors import NotStoredError
from sparecast.jobs import line_review
from sparecast.jobs.demand_refresh import DemandTable, refresh_demand
from sparecast.jobs.line_review import review_lines
from sparecast.queries.context import DEFAULT_SETTINGS, create_planning
from tests.builders import collect_sorted_tuples, write_tables

JANUARY = date(2026, 1, 31)
CREDIT = {"doc_id": 1, "doc_type": "sales_credit"}


@pytest.fixture
def extract(spark, tmp_path):
    """Return a factory that writes headers and lines as a new ERP snapshot and creates its planning context."""
    snapshot_ids = count()

    def create_extract(headers, lines):
        extract_dir = write_tables(
            tmp_path / f"extract{next(snapshot_ids)}",
            erp_documents=headers,
            erp_lines=lines,
        )
        return create_planning(spark, extract_dir, DEFAULT_SETTINGS)

    return create_extract


@pytest.fixture
def demand(spark, tmp_path):
    return DemandTable(spark, str(tmp_path / "demand"))


def standing(demand):
    return collect_sorted_tuples(
        demand.read()
        .where("line_count > 0")
        .select("item_id", "month", "qty", "line_count")
    )


def test_line_corrections_are_idempotent_and_retractions_use_corrected_values(
    extract, demand
):
    headers = [
        {"doc_id": 1},
        {"doc_id": 2},
        {"doc_id": 3, "cancelled": "Y"},
        {"doc_id": 4},
        CREDIT,
    ]
    unchanged_lines = [
        {"doc_id": 4, "line_no": n, "item_id": "d", "qty": qty}
        for n, qty in enumerate([0.1, 0.2, None])
    ]
    initial_lines = [
        {"doc_id": 1, "qty": 100},
        {"doc_id": 2, "item_id": "b", "qty": 5},
        {"doc_id": 3, "qty": 1},
    ]
    updated_lines = [
        {"doc_id": 1, "qty": 10},
        {"doc_id": 1, "line_no": 1, "item_id": None, "qty": 9},
        {"doc_id": 2, "item_id": "c", "qty": 5},
        {"doc_id": 3, "qty": 7},
        CREDIT | {"qty": 2.5},
    ]
    refresh_demand(extract(headers, initial_lines + unchanged_lines), demand)
    initial_demand = standing(demand)
    lines_df = extract(headers, updated_lines + unchanged_lines).lines

    assert review_lines(lines_df, demand) == 4
    assert standing(demand) == [
        ("a", JANUARY, 7.5, 2),
        ("c", JANUARY, 5, 1),
        ("d", JANUARY, 0.3, 3),
    ]
    assert collect_sorted_tuples(demand.corrections().drop("load", "doc_date")) == [
        ("sales_credit", 1, "a", 0, -2.5, 0, 1, "added"),
        ("sales_invoice", 1, "a", 100, 10, 1, 1, "edited"),
        ("sales_invoice", 2, "b", 5, 0, 1, 0, "removed"),
        ("sales_invoice", 2, "c", 0, 5, 0, 1, "added"),
    ]
    assert demand.retractions().isEmpty()
    assert [collect_sorted_tuples(demand.as_of(load)) for load in (0, 1, 2)] == [
        [],
        initial_demand,
        standing(demand),
    ]

    files_before = [
        table.read().inputFiles()
        for table in (demand.journal, demand.totals, demand.reviewed)
    ]
    assert review_lines(lines_df, demand) == 0
    assert [
        table.read().inputFiles()
        for table in (demand.journal, demand.totals, demand.reviewed)
    ] == files_before

    refresh_demand(extract(headers[2:], updated_lines + unchanged_lines), demand)
    assert standing(demand) == [("a", JANUARY, -2.5, 1), ("d", JANUARY, 0.3, 3)]


def test_incremental_review_compares_only_changed_blocks(extract, demand, monkeypatch):
    headers = [{"doc_id": 5000 * block} for block in range(4)]
    lines = [header | {"qty": 1} for header in headers]
    compared_blocks = []
    original_blocks_in_doubt = line_review.blocks_in_doubt

    def record_compared_blocks(*args):
        blocks_df = original_blocks_in_doubt(*args)
        compared_blocks.append(sorted(row.block for row in blocks_df.collect()))
        return blocks_df

    monkeypatch.setattr(line_review, "blocks_in_doubt", record_compared_blocks)
    refresh_demand(extract(headers, lines), demand)
    updated_lines = [lines[0], lines[1] | {"qty": 3}, lines[2]]
    assert [
        review_lines(extract(headers, rows).lines, demand)
        for rows in (lines, updated_lines)
    ] == [0, 2]
    assert compared_blocks == [[0, 1, 2, 3], [1, 3]]
    assert standing(demand) == [("a", JANUARY, 5, 3)]


def test_recovers_from_failed_review_even_if_line_was_reverted(
    extract, demand, monkeypatch
):
    def fail_post_entries(table):
        raise OSError("lost")

    original_planning, edited_planning = (
        extract([{"doc_id": 1}], [{"doc_id": 1, "qty": qty}]) for qty in (1, 8)
    )
    refresh_demand(original_planning, demand)
    review_lines(original_planning.lines, demand)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(line_review, "post_entries", fail_post_entries)
        review_lines(edited_planning.lines, demand)
    assert standing(demand) == [("a", JANUARY, 1, 1)]
    assert review_lines(original_planning.lines, demand) == 1
    assert standing(demand) == [("a", JANUARY, 1, 1)]


def test_review_requires_initial_load_but_accepts_empty_table(extract, demand):
    empty_planning = extract([], [])
    with pytest.raises(NotStoredError):
        review_lines(empty_planning.lines, demand)
    refresh_demand(empty_planning, demand)
    assert review_lines(empty_planning.lines, demand) == 0
    assert demand.corrections().isEmpty()
