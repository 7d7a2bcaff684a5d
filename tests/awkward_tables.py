"""Small input tables with deliberately dirty data and edge cases. All names, comments and figures are synthetic.

Sales are skewed: one item and one customer each account for a third. Quantities include tenths, which doubles cannot
represent exactly; dates fall on every window boundary; and every nullable column contains some nulls.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sparecast.operators.sheets import MONTH_NUMBERS
from tests.builders import write_tables

ITEMS = [
    "007",
    "7",
    "1E5",
    " 7",
    "ñu",
    "Ñu",
    "\N{FULLWIDTH TILDE}",
    "\N{WRENCH}",
    *(f"P-{n:03d}" for n in range(112)),
]
TEXTS = [
    "plain",
    "",
    " pad ",
    'a;b "c" \\d',
    "two\nlines",
    "dos\r\nlíneas",
    "bare\rreturn",
    "NULL",
    "#1",
    "x" * 6000,
]
BRANDS = [
    "QUELVORA",
    "quelvora ",
    "Quelvora Sur",
    "DRAX_O",
    "DRAX-O",
    "PEÑA",
    "PENA",
    "AB",
    "   ",
    "",
    None,
    "AB",
]
CLASSES = {
    "category": ["Seals", "SEALS", None],
    "subcategory": ["Ring", "", None],
    "item_type": ["Heavy", None],
}
BOUNDARY_DATES = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 7, 17),
    date(2024, 7, 18),
    date(2026, 7, 18),
    date(2026, 7, 19),
]
QUANTITIES = [1, 1, 1, 2, 2, 3, 5, 12, 40, 0.1, 0.2, 0.3, -0.3, 0.5, 2.125, 0, -1, None]
PARSABLE_CELLS = [
    "0",
    "0",
    "0",
    "1",
    "4",
    "+4",
    "2.0",
    "1e2",
    "-3",
    " 7 ",
    "\xa05",
    ".5",
]
UNPARSABLE_CELLS = ["", "s/d", "1,5", "NaN", "inf", "5d", "1e999", None]
SELLER_NAMES = ["Ana Orvanelq", "ORVANELQ hijo", None, "Beto"]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    documents, lines = _random_documents_and_lines(rng)
    location = write_tables(
        data_dir,
        erp_documents=documents,
        erp_lines=lines,
        articles=[_random_article(rng, item_id) for item_id in ITEMS],
        warehouse_stock=[
            _random_stock(rng, item, code)
            for item in ITEMS
            for code in rng.sample(["11", "14", "110", "11 "], 3)
        ],
        list_prices=[
            {
                "item_id": item_id,
                "price_list": price_list,
                "price": rng.choice([None, 0, 19.99, 250]),
            }
            for item_id in ITEMS
            for price_list in rng.sample([1, 11, 12, 13, 14], 3)
        ],
        article_groups=[
            {"group_id": 1, "group_name": "Bearings"},
            {"group_id": 2, "group_name": None},
        ],
        brands=[
            {"brand_id": brand_id, "brand": name}
            for brand_id, name in enumerate(BRANDS)
        ],
        sellers=[
            {"seller_id": seller_id, "seller_name": name}
            for seller_id, name in enumerate(SELLER_NAMES)
        ],
        brand_params=_build_brand_params(),
        lifecycle_params=[
            {
                "row_no": row_no,
                **_random_classification(rng),
                "lifecycle_months": rng.choice([None, 12, 60]),
            }
            for row_no in range(14)
        ],
        visit_forms=_random_visit_forms(rng),
    )
    pq.write_table(_random_demand_sheet(rng), data_dir / "demand_sheet.parquet")
    return location


def _random_date(rng: random.Random) -> date:
    return (
        rng.choice(BOUNDARY_DATES)
        if rng.random() < 0.05
        else date(2023, 11, 1) + timedelta(rng.randrange(1010))
    )


def _random_classification(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in CLASSES.items()}


def _random_article(rng: random.Random, item_id: str) -> dict:
    return {
        "item_id": item_id,
        "description": rng.choice([*TEXTS, None]),
        "group_id": rng.choice([1, 2, 99, None]),
        "brand_id": rng.choice([0] * 20 + [*range(len(BRANDS)), 99, None]),
        **_random_classification(rng),
        "last_purchase_date": rng.choice([None, date(2025, 7, 17), date(2025, 7, 18)]),
        "last_purchase_price": rng.choice([None, 0, 2.5, 5, 17.3333, 1250]),
        "frozen": rng.choice(["N"] * 30 + ["Y", "n", None]),
    }


def _random_stock(rng: random.Random, item_id: str, warehouse: str) -> dict:
    return {
        "item_id": item_id,
        "warehouse": warehouse,
        "on_hand": rng.choice([0.1, 0.2, 1, 2, 3, 4, 6, 9, 15, 0, -2, None, 1000]),
        "committed_qty": rng.choice([0, 0, 0.3, 4, None]),
        "on_order": rng.choice([0, 0, 0.2, 6, None]),
        **{
            name: rng.choice([None, 0, 3.5])
            for name in ("avg_cost", "min_stock", "max_stock")
        },
    }


def _random_documents_and_lines(rng: random.Random) -> tuple[list[dict], list[dict]]:
    counts = {
        "sales_invoice": 1100,
        "sales_credit": 150,
        "purchase_order": 150,
        "goods_receipt": 300,
        "purchase_invoice": 120,
        "purchase_credit": 40,
    }
    documents, lines = [], []
    for doc_type, count in counts.items():
        for doc_id in range(count):
            key = {"doc_id": doc_id, "doc_type": doc_type}
            if rng.random() < 0.98:
                documents.append(key | _random_header(rng))
            lines += [
                key | _random_line(rng, line_no) for line_no in range(rng.randrange(8))
            ]
    rng.shuffle(lines)
    return documents, lines


def _random_header(rng: random.Random) -> dict:
    doc_date = _random_date(rng)
    return {
        "doc_num": rng.randrange(1000),
        "doc_date": doc_date,
        "created_date": rng.choice(
            [doc_date] * 6
            + [doc_date + timedelta(120), date(2026, 5, 31), date(2026, 6, 1), None]
        ),
        "cancelled": rng.choice("NNNNNNNNNNNNYC"),
        "partner_id": rng.choice(["C0", "C0", "C0", "c0", "C1", "C2", "C3", "", None]),
        "partner_name": rng.choice(["Counter", "COUNTER", None]),
        "seller_id": rng.choice([0, 1, 2, 3, 99, None]),
        "remarks": rng.choice([*TEXTS[:-1], None]),
    }


def _random_line(rng: random.Random, line_no: int) -> dict:
    regular_item = ITEMS[int(rng.triangular(0, len(ITEMS) - 4, 0))]
    return {
        "line_no": line_no,
        "item_id": rng.choices(
            [regular_item, ITEMS[0], "unknown", None], [63, 33, 2, 2]
        )[0],
        "qty": rng.choice(QUANTITIES),
        "base_type": rng.choice([22] * 6 + [18, None]),
        "base_doc_id": rng.choice([rng.randrange(160)] * 5 + [3, 3, None]),
        "base_line_no": rng.choice([0, 0, 1, 2, 3, None]),
    }


def _build_brand_params() -> list[dict]:
    rows = [
        ("\tquelvora\xa0", True, " 4 "),
        ("QUELVORA", False, "9"),
        ("drax_o", True, "2,5"),
        ("Peña", True, "+1.5e0"),
        ("b", True, None),
        ("PENA", None, "3"),
        (" ", True, "1"),
        (None, True, "1"),
    ]
    return [
        {"row_no": row_no, "brand": brand, "stocked": stocked, "target_months": target}
        for row_no, (brand, stocked, target) in enumerate(rows)
    ]


def _random_visit_forms(rng: random.Random) -> list[dict]:
    forms = [
        {
            "form_id": form_id,
            "submitted_at": datetime(2026, 1, 1, tzinfo=UTC)
            + timedelta(hours=rng.randrange(-30, 30)),
            "visit_date": date(2025, 11, 1) + timedelta(rng.randrange(60)),
            "seller_name": rng.choice(["Ana", "ana", "Beto"]),
            "customer_name": "Counter",
            "visit_type": "complaint",
            "visit_comment": rng.choice(
                [*TEXTS, None, "\t\n", "\xa0\N{EM SPACE}", "\N{ZERO WIDTH SPACE}"]
            ),
            "needs_follow_up": rng.random() < 0.5,
            "follow_up_date": rng.choice([None, _random_date(rng)]),
        }
        for form_id in range(80)
    ]
    return forms + rng.choices(forms, k=40)


def _random_demand_sheet(rng: random.Random) -> pa.Table:
    month_columns = [
        f"venta_{name}_2022" for name in MONTH_NUMBERS if name != "septiembre"
    ]
    month_columns += [f"venta_2023_{month:02d}" for month in range(1, 10)]
    rng.shuffle(month_columns)
    choices = {
        "item_id": [*ITEMS[:20], "007\t", "\xa0007", "p-001", "", " ", None],
        "description": ["plain", "Plain", None],
        "brand": ["AB", None],
        "category": ["Seals"],
        **dict.fromkeys(
            [*month_columns, "venta_total_2022", "venta_proyecto"],
            PARSABLE_CELLS + UNPARSABLE_CELLS,
        ),
    }
    columns = {
        name: pa.array(rng.choices(values, k=60), pa.string())
        for name, values in choices.items()
    }
    return pa.table({"row_no": range(1, 61), **columns})
