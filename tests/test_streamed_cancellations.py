"""Check that sales and delivery streams handle late-arriving, redated and cancelled document headers."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sparecast.errors import ConfigurationError
from sparecast.queries.context import DEFAULT_SETTINGS, create_planning
from sparecast.queries.incremental import (
    stream_lead_times,
    stream_monthly_demand,
    stream_reorder_alerts,
)
from sparecast.sources import tables
from sparecast.sources.erp import ErpSource
from sparecast.streaming.alerts import AlertLog, start_reorder_alerts
from sparecast.streaming.batches import StreamOptions
from sparecast.streaming.demand import DemandLog, start_monthly_demand
from sparecast.streaming.lead_times import DeliveryLog, start_lead_times
from sparecast.streaming.sales import SalesLog
from tests.builders import build_arrow_table, table, collect_sorted_tuples, write_tables

JANUARY = date(2026, 1, 31)
MARCH = date(2026, 3, 31)
CREDIT = {"doc_id": 1, "doc_type": "sales_credit"}
CANCELLED = {"cancelled": "Y"}


class FakeErp:
    """Fake ERP with one unit each of items `a` and `b` in stock. Headers are overwritten; lines are appended."""

    def __init__(self, spark, base_dir: Path) -> None:
        static_dir = write_tables(
            base_dir / "fixed",
            articles=[{"item_id": item, "brand_id": 1} for item in "ab"],
            brands=[{"brand_id": 1, "brand": "X"}],
            brand_params=[{"row_no": 1, "brand": "X", "stocked": True}],
            warehouse_stock=[
                {"item_id": item, "warehouse": "11", "on_hand": 1} for item in "ab"
            ],
        )
        (base_dir / "erp_lines.parquet").mkdir()
        self.planning = create_planning(spark, static_dir, DEFAULT_SETTINGS)
        self.lines = ErpSource(spark, str(base_dir)).stream("erp_lines")
        self._folder, self._files = base_dir, count()

    def set_headers(self, *headers: dict) -> None:
        pq.write_table(
            build_arrow_table("erp_documents", headers),
            self._folder / "fixed" / "erp_documents.parquet",
        )

    def add_lines(self, *lines: dict) -> None:
        staging_path = self._folder / f"{next(self._files)}.parquet"
        pq.write_table(build_arrow_table("erp_lines", lines), staging_path)
        staging_path.rename(self._folder / "erp_lines.parquet" / staging_path.name)


@pytest.fixture
def shop(spark, tmp_path):
    return FakeErp(spark, tmp_path)


def test_restart_retracts_cancelled_sales_and_applies_late_and_redated_headers(
    spark, shop, tmp_path
):
    log = DemandLog(spark, str(tmp_path / "log"))
    options = StreamOptions(str(tmp_path / "progress"))

    def run_demand_stream():
        start_monthly_demand(shop.lines, shop.planning, log, options).awaitTermination()
        return collect_sorted_tuples(log.read())

    shop.set_headers({"doc_id": 1}, {"doc_id": 2}, CREDIT)
    shop.add_lines(
        {"doc_id": 1, "qty": 10, "item_id": "b"},
        {"doc_id": 2, "qty": 5},
        CREDIT | {"qty": 2},
    )
    shop.add_lines(
        {"doc_id": 3, "qty": 0.5},
        {"doc_id": 3, "line_no": 1},
        {"doc_id": 3, "line_no": 2, "item_id": None},
    )
    assert run_demand_stream() == [("a", JANUARY, 3, 2), ("b", JANUARY, 10, 1)]

    shop.set_headers(
        {"doc_id": 1} | CANCELLED,
        {"doc_id": 2, "doc_date": MARCH},
        {"doc_id": 3},
        CREDIT | CANCELLED,
    )
    # Simulate a stream startup that was interrupted after header reconciliation.
    log.sales.review(shop.planning.erp)
    assert run_demand_stream() == [("a", JANUARY, 0.5, 2), ("a", MARCH, 5, 1)]

    files_before = log.changes.read().inputFiles()
    assert run_demand_stream() == [("a", JANUARY, 0.5, 2), ("a", MARCH, 5, 1)]
    assert log.changes.read().inputFiles() == files_before


def test_header_changes_are_deferred_until_reconciliation_and_replay_is_idempotent(
    spark, shop, tmp_path
):
    log = SalesLog(spark, str(tmp_path / "log"))
    options = StreamOptions("progress", review_batches=2)

    def process_batch(batch_id, *lines):
        start_position = log.position()
        log.take_batch(
            table(spark, "erp_lines", *lines), batch_id, shop.planning.erp, options
        )
        return collect_sorted_tuples(
            log.movements(start_position).select("net_qty", "line_count")
        )

    shop.set_headers({"doc_id": 1}, {"doc_id": 2})
    assert process_batch(0, {"doc_id": 1, "qty": 10}) == [(10, 1)]
    shop.set_headers({"doc_id": 1} | CANCELLED, {"doc_id": 2})
    assert process_batch(1, {"doc_id": 2, "qty": 5}) == [(5, 1)]
    assert process_batch(1, {"doc_id": 2, "qty": 5}) == []
    assert process_batch(2) == [(-10, -1)]
    shop.set_headers({"doc_id": 1}, {"doc_id": 2})
    assert process_batch(4) == [(10, 1)]


def test_running_stream_clears_alert_when_sale_is_cancelled(spark, shop, tmp_path):
    log = AlertLog(spark, str(tmp_path / "log"))
    options = StreamOptions(
        str(tmp_path / "progress"), interval="200 milliseconds", review_batches=1
    )
    shop.set_headers({"doc_id": 1})
    shop.add_lines({"doc_id": 1, "qty": 48})
    query = start_reorder_alerts(shop.lines, shop.planning, log, options)
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(log.read().select("item_id")) == [("a",)]
        shop.set_headers({"doc_id": 1} | CANCELLED, {"doc_id": 2})
        shop.add_lines({"doc_id": 2, "item_id": "b", "qty": 48})
        query.processAllAvailable()
        assert collect_sorted_tuples(log.read().select("item_id")) == [("b",)]
    finally:
        query.stop()


def test_deliveries_reflect_late_redated_and_cancelled_orders_and_receipts(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_MAX_FRAGMENTS", 2)
    log = DeliveryLog(spark, str(tmp_path / "log"))
    options = StreamOptions(str(tmp_path / "progress"))

    def make_order(doc_id, day=5):
        return {
            "doc_id": doc_id,
            "doc_type": "purchase_order",
            "created_date": date(2026, 1, day),
        }

    def make_receipt(doc_id, day=15):
        return {
            "doc_id": doc_id,
            "doc_type": "goods_receipt",
            "doc_date": date(2026, 1, day),
        }

    def run_lead_time_stream():
        start_lead_times(shop.lines, shop.planning, log, options).awaitTermination()
        return collect_sorted_tuples(
            log.read(DEFAULT_SETTINGS.calendar).select("receipt_id", "days")
        )

    doc_ids = range(7)
    initial_headers = [make_order(n) for n in doc_ids if n != 4] + [
        make_receipt(n) for n in doc_ids if n != 5
    ]
    shop.set_headers(*initial_headers)
    receipt_line_template = {
        "doc_type": "goods_receipt",
        "base_type": 22,
        "base_line_no": 0,
    }
    shop.add_lines(
        *(receipt_line_template | {"doc_id": n, "base_doc_id": n} for n in doc_ids)
    )
    shop.add_lines(*({"doc_id": n, "doc_type": "purchase_order"} for n in doc_ids))
    assert run_lead_time_stream() == [(n, 10) for n in (0, 1, 2, 3, 6)]

    orders = [
        make_order(0),
        make_order(1) | CANCELLED,
        make_order(2),
        make_order(3, day=1),
        make_order(4),
        make_order(5),
        make_order(6, day=16),
    ]
    receipts = [
        make_receipt(0),
        make_receipt(1),
        make_receipt(2) | CANCELLED,
        make_receipt(3, day=21),
        make_receipt(4),
        make_receipt(5),
        make_receipt(6),
    ]
    shop.set_headers(*orders, *receipts)
    assert run_lead_time_stream() == [(0, 10), (3, 20), (4, 10), (5, 10)]
    assert log.deliveries.read().where("receipt_id = 0").count() == 1

    files_before = log.deliveries.read().inputFiles()
    assert run_lead_time_stream() == [(0, 10), (3, 20), (4, 10), (5, 10)]
    assert log.deliveries.read().inputFiles() == files_before

    shop.set_headers(*initial_headers)
    assert run_lead_time_stream() == [(n, 10) for n in (0, 1, 2, 3, 6)]
    assert log.deliveries.read().count() == 5


def test_review_batches_must_be_positive():
    with pytest.raises(ConfigurationError):
        StreamOptions("progress", review_batches=0)


@pytest.mark.parametrize(
    "query", [stream_monthly_demand, stream_reorder_alerts, stream_lead_times]
)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()
