from datetime import date, timedelta

import pytest

from sparecast.operators import purchasing, sales
from sparecast.operators.ledger import SALES, build_signed_ledger
from sparecast.operators.reach import estimate_reach
from tests.builders import collect_by_key, table, collect_sorted_tuples

START, END = date(2024, 1, 1), date(2026, 7, 18)
CREDIT = {"doc_type": "sales_credit"}


def ledger(spark, documents, lines):
    return build_signed_ledger(
        table(spark, "erp_documents", *documents),
        table(spark, "erp_lines", *lines),
        SALES,
        START,
        END,
    )


def test_credit_note_offsets_invoice_with_same_id(spark):
    documents = [
        {"doc_id": 1},
        {"doc_id": 1} | CREDIT,
        {"doc_id": 2, "cancelled": "Y"},
        {"doc_id": 3, "cancelled": "C"},
    ]
    lines = [
        {"doc_id": 1, "qty": 3},
        {"doc_id": 1, "qty": 2, "line_no": 1},
        {"doc_id": 1, "qty": 1} | CREDIT,
        *({"doc_id": doc_id, "qty": 50} for doc_id in (2, 3, 4)),
    ]
    metrics = sales.compute_sales_metrics(ledger(spark, documents, lines)).first()
    assert (
        metrics.units_24m,
        metrics.documents,
        metrics.net_invoices,
        metrics.customers,
    ) == (4, 2, 0, 0)


def test_date_range_bounds_are_inclusive(spark):
    doc_dates = [START - timedelta(1), START, END, END + timedelta(1)]
    documents = [
        {"doc_id": doc_id, "doc_date": doc_date}
        for doc_id, doc_date in enumerate(doc_dates)
    ]
    lines = [{"doc_id": doc_id} for doc_id in range(4)]
    assert collect_sorted_tuples(
        ledger(spark, documents, lines).select("doc_date", "net_qty")
    ) == [(START, None), (END, None)]


def test_seller_ties_break_by_id_and_share_is_null_for_zero_total(spark):
    documents = [
        {"doc_id": 1},
        {"doc_id": 2, "seller_id": 5},
        {"doc_id": 3, "seller_id": 9} | CREDIT,
    ]
    lines = [
        {"doc_id": 1, "qty": 0.1},
        {"doc_id": 2, "qty": 0.1},
        {"doc_id": 3, "qty": 0.2} | CREDIT,
    ]
    totals = sales.compute_document_totals(
        ledger(spark, documents, lines), *sales.SELLER_KEY
    )
    top_sellers = sales.get_labelled_top_sellers(
        totals, table(spark, "sellers", {"seller_id": 5, "seller_name": "Ana"})
    )
    assert collect_sorted_tuples(top_sellers.select("place", "label", "share")) == [
        (1, "5 - Ana", None),
        (2, " - no seller", None),
    ]


def test_lead_time_includes_partial_deliveries_and_excludes_receipts_before_order_date(
    spark,
):
    order_date = date(2026, 1, 10)
    order = {"doc_type": "purchase_order", "doc_id": 1}
    receipt = {"doc_type": "goods_receipt"}
    receipt_headers = [
        receipt | {"doc_id": n, "doc_date": order_date + timedelta(days)}
        for n, days in enumerate([10, 30, -1])
    ]
    receipt_line = receipt | {
        "item_id": "renamed",
        "base_type": 22,
        "base_doc_id": 1,
        "base_line_no": 0,
    }
    documents = table(
        spark, "erp_documents", order | {"created_date": order_date}, *receipt_headers
    )
    lines = table(
        spark,
        "erp_lines",
        order,
        *(receipt_line | {"doc_id": n, "qty": 10**n} for n in range(3)),
    )
    deliveries = purchasing.deliveries(
        purchasing.get_receipt_lines(documents, lines, START, END),
        purchasing.select_order_lines(purchasing.ordered(documents, lines)),
    )
    assert collect_sorted_tuples(purchasing.lead_times(deliveries)) == [
        ("a", 2, 20.0, 10, 30, date(2026, 2, 9))
    ]


def test_estimated_reach_deduplicates_customers_per_brand(spark):
    lines = spark.range(60_000).selectExpr(
        "if(id < 3, 'rare', if(id < 30000, 'a', 'b')) AS item_id",
        "if(id < 3, NULL, concat('C', id % 20000)) AS partner_id",
        "id div 2 AS doc_id",
        "if(id % 2 = 0, 1, -1) AS sign",
    )
    items = spark.sql("VALUES ('a', 'X'), ('b', 'X'), ('rare', NULL)").toDF(
        "item_id", "brand"
    )
    reach = collect_by_key(estimate_reach(lines, items), "level", "name")
    assert set(reach) == {
        ("item", "a"),
        ("item", "b"),
        ("item", "rare"),
        ("brand", "X"),
    }
    assert reach["item", "rare"][2:] == (3, 0, 3)
    assert reach["brand", "X"][2:] == (
        59_997,
        pytest.approx(20_000, rel=0.04),
        pytest.approx(59_997, rel=0.04),
    )
