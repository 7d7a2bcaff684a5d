"""End-to-end query tests on small synthetic inputs, with hand-computed results for signs, tie-breaks and date bounds."""

import math
from dataclasses import replace
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sparecast.queries import exports, inventory, trade
from sparecast.queries.context import DEFAULT_SETTINGS
from tests.builders import collect_by_key, collect_sorted_tuples, write_tables

FIRST = date(2024, 7, 18)
LAST = date(2026, 7, 18)
DAY = timedelta(days=1)


def document(kind, day, *lines, **header):
    """Return a document header and its (item_id, qty) lines."""
    return {"doc_type": kind, "doc_date": day, **header}, lines


def make_sales_invoice(day, *lines, **header):
    return document("sales_invoice", day, *lines, **header)


@pytest.fixture
def erp(tmp_path):
    """Write ERP tables for the given documents, setting up each item for planning with stock of 1 and a price of 10."""

    def write_erp_tables(*documents, **table_overrides):
        item_ids = dict.fromkeys(
            item_id for _, lines in documents for item_id, _ in lines if item_id
        )
        default_tables = {
            "erp_documents": [
                header | {"doc_id": doc_id}
                for doc_id, (header, _) in enumerate(documents)
            ],
            "erp_lines": [
                {
                    "doc_id": doc_id,
                    "doc_type": header["doc_type"],
                    "line_no": line_no,
                    "item_id": item_id,
                    "qty": qty,
                }
                for doc_id, (header, lines) in enumerate(documents)
                for line_no, (item_id, qty) in enumerate(lines)
            ],
            "articles": [
                {"item_id": item_id, "brand_id": 1, "last_purchase_price": 10}
                for item_id in item_ids
            ],
            "warehouse_stock": [
                {"item_id": item_id, "warehouse": "11", "on_hand": 1}
                for item_id in item_ids
            ],
            "brands": [{"brand_id": 1, "brand": "X"}],
            "brand_params": [{"row_no": 1, "brand": "X", "stocked": True}],
        }
        return write_tables(tmp_path, **default_tables | table_overrides)

    return write_erp_tables


def test_purchase_metrics(spark, erp):
    data_dir = erp(
        document(
            "purchase_invoice", FIRST, ("a", 10), ("a", None), (None, 9), partner_id="s"
        ),
        document("purchase_invoice", LAST, ("a", 5), partner_id="S"),
        document("purchase_credit", LAST, ("a", 3), ("b", 1)),
        *(
            document("purchase_invoice", day, ("a", 100))
            for day in (FIRST - DAY, LAST + DAY)
        ),
        document("purchase_invoice", LAST, ("a", 100), cancelled="C"),
        make_sales_invoice(LAST, ("a", 100)),
    )
    assert collect_sorted_tuples(trade.purchase_metrics(spark, data_dir)) == [
        ("a", 12, 2, 1, 3, 1, 1 / 24, 24, 2),
        ("b", -1, 0, 1, 1, -1, -1 / 24, None, 0),
    ]


def test_purchase_order_sizes(spark, erp):
    data_dir = erp(
        document("purchase_order", FIRST, ("a", 4), ("a", 5), (None, 1)),
        document("purchase_order", LAST, ("a", None)),
        *(
            document("purchase_order", day, ("a", 100))
            for day in (FIRST - DAY, LAST + DAY)
        ),
        document("purchase_order", LAST, ("a", 100), cancelled="Y"),
    )
    assert collect_sorted_tuples(trade.purchase_order_sizes(spark, data_dir)) == [
        ("a", 2, 9, 4.5)
    ]


def test_top_customers(spark, erp):
    data_dir = erp(
        make_sales_invoice(FIRST, ("a", 9), partner_id="z", partner_name="most units"),
        document(
            "sales_credit", LAST, ("a", 2), partner_id="z", partner_name="most units"
        ),
        *[
            make_sales_invoice(
                FIRST, ("a", 3), partner_id="y", partner_name="more documents"
            )
        ]
        * 2,
        make_sales_invoice(LAST, ("a", 6), partner_id="x", partner_name="later"),
        *(
            make_sales_invoice(FIRST, ("a", 6), partner_id=partner_id)
            for partner_id in (None, "a", "B")
        ),
        *(
            make_sales_invoice(day, ("a", 100), partner_id="outside")
            for day in (FIRST - DAY, LAST + DAY)
        ),
    )
    assert collect_sorted_tuples(
        trade.top_customers(spark, data_dir).drop("item_id", "partner_id")
    ) == [
        (1, "z - most units", 7, 0, LAST),
        (2, "y - more documents", 6, 2, FIRST),
        (3, "x - later", 6, 1, LAST),
        (4, "B - ", 6, 1, FIRST),
        (5, "a - ", 6, 1, FIRST),
    ]


def test_seller_invoice_export(spark, erp):
    start_date = date(2026, 6, 1)
    data_dir = erp(
        make_sales_invoice(start_date, seller_id=1, remarks="a;\nb"),
        make_sales_invoice(LAST + DAY, seller_id=1),
        make_sales_invoice(start_date - DAY, seller_id=1),
        make_sales_invoice(start_date, seller_id=1, cancelled="Y"),
        document("sales_credit", start_date, seller_id=1),
        *(
            make_sales_invoice(start_date, seller_id=other_seller_id)
            for other_seller_id in (2, 3, None)
        ),
        sellers=[
            {"seller_id": 1, "seller_name": "A. Orvanelqa"},
            {"seller_id": 2, "seller_name": "Orvanel"},
        ],
    )
    actual = exports.seller_invoice_export(spark, data_dir).select(
        "doc_id", "seller_name", "remarks"
    )
    assert collect_sorted_tuples(actual) == [
        (0, "A. Orvanelqa", "a;\nb"),
        (1, "A. Orvanelqa", None),
    ]


def test_brand_item_counts(spark, erp):
    data_dir = erp(
        brands=[
            {"brand_id": brand_id, "brand": name}
            for brand_id, name in enumerate(["a", "B", "B", "z", " ", "unused"])
        ],
        articles=[
            {"item_id": str(n), "brand_id": brand_id, "frozen": "Y"}
            for n, brand_id in enumerate([0, 1, 2, 3, 3, 4])
        ],
    )
    actual = collect_sorted_tuples(inventory.brand_item_counts(spark, data_dir))
    assert actual == [(0, "a", 1, 4), (1, "B", 1, 2), (2, "B", 1, 3), (3, "z", 2, 1)]


def test_abc_by_supply_type(spark, erp):
    months = DEFAULT_SETTINGS.calendar.months[-7:-1]
    data_dir = erp(
        *(make_sales_invoice(month, ("regular", 100)) for month in months),
        *(make_sales_invoice(month, ("occasional", 50)) for month in months[:3]),
        make_sales_invoice(
            LAST, ("project", 200), ("special", 30), ("other special", 20)
        ),
    )
    assert collect_sorted_tuples(inventory.abc_by_supply_type(spark, data_dir)) == [
        ("occasional_stock", "medium", 1, 100),
        ("project_item", "high", 1, 100),
        ("regular_stock", "high", 1, 100),
        ("special_order", "low", 2, 100),
    ]


def test_approx_customer_counts_are_within_tolerance(spark, sample_dir):
    exact_metrics = collect_by_key(trade.sales_metrics(spark, sample_dir))
    estimates = (
        trade.approx_customer_counts(spark, sample_dir)
        .where("level = 'item'")
        .collect()
    )
    assert len(estimates) > 0.9 * len(exact_metrics)
    for row in estimates:
        for metric in ("customers", "documents"):
            assert math.isclose(
                row[metric], exact_metrics[row.name][metric], rel_tol=0.05, abs_tol=1
            )
