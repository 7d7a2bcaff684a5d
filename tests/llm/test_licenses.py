"""Tests for license scanning. All notices and tags are synthetic."""

import random

import pytest

from sparecast.llm import queries
from sparecast.llm.license_terms import evaluate
from sparecast.llm.licenses import scan_licenses
from tests.builders import collect_by_key, collect_sorted_tuples
from tests.comparison import assert_same_table
from tests.llm.corpora import documents, run_sql, build_dirty_documents


def test_base_columns_match_reference_sql(spark, corpus_dir):
    report = queries.license_report(spark, corpus_dir)
    expected = run_sql("base_notices", corpus_dir)
    assert_same_table(report.select(expected.column_names), expected)
    for row in report.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (row.labels == "") == (row.score == 0)
        assert row.score <= 1


@pytest.mark.parametrize(
    ("tokens", "expression", "restriction"),
    [
        ("MIT or GPL-3.0-only and AGPL-3.0", "MIT OR GPL-3.0-only AND AGPL-3.0", 0.1),
        (
            "( MIT OR GPL-3.0-only ) AND AGPL-3.0",
            "(MIT OR GPL-3.0-only) AND AGPL-3.0",
            0.7,
        ),
        (
            "MPL-2.0 AND GPL-2.0+ WITH Bison-exception",
            "MPL-2.0 AND GPL-2.0+ WITH Bison-exception",
            0.45,
        ),
        ("( ( CC-BY-NC-4.0 ) ) ) as stated", "CC-BY-NC-4.0", 0.8),
        ("LicenseRef-ours", "LicenseRef-ours", 0.9),
        ("MIT and Artistic-2.0", "MIT AND Artistic-2.0", 0.9),
        ("MIT and the rest is ours", "MIT", 0.1),
        ("AGPL-3.0 with no exceptions", "AGPL-3.0", 0.7),
        ("GPL-2.0 or ( at your option ) later", "GPL-2.0", 0.6),
        ("( MIT AND GPL-3.0 ) WITH Bison-exception", "MIT AND GPL-3.0", 0.6),
        ("0BSD", "0BSD", 0),
    ],
)
def test_precedence_and_parentheses(tokens, expression, restriction):
    terms = evaluate(tokens.split())
    assert (terms.expression, terms.restriction) == (
        expression,
        pytest.approx(restriction),
    )


def test_random_expression_scores_match_tree_evaluation():
    rng = random.Random(0)
    scores = {
        "MIT": 0.1,
        "MPL-2.0": 0.4,
        "AGPL-3.0": 0.7,
        "GPL-2.0 WITH Font-exception": 0.45,
    }

    def build_expr(depth, parent_op):
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(list(scores.items()))
        op = rng.choice(["AND", "OR"])
        operands, restrictions = zip(
            build_expr(depth - 1, op), build_expr(depth - 1, op), strict=True
        )
        text = f" {op} ".join(operands)
        use_parens = (op, parent_op) == ("OR", "AND") or rng.random() < 0.2
        return f"( {text} )" if use_parens else text, (max if op == "AND" else min)(
            restrictions
        )

    for text, restriction in (build_expr(4, None) for _ in range(300)):
        assert evaluate(text.split()).restriction == pytest.approx(restriction)


@pytest.mark.parametrize(
    "tokens", ["", "MIT OR", "AND MIT", "( MIT", "( )", "MIT AND OR ISC", "( MIT ISC )"]
)
def test_malformed_expressions(tokens):
    assert evaluate(tokens.split()) is None


def test_spdx_tags_dual_licenses_and_nested_notices(spark):
    cases = {
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0) */": (
            "MIT OR GPL-2.0",
            ["gpl", "mit"],
            0.1,
        ),
        "<!-- spdx-license-identifier: ISC -->\nAll rights reserved.": (
            "ISC AND reserved",
            ["isc", "reserved"],
            0.1,
        ),
        "SPDX-License-Identifier:\nMIT": ("unknown", ["unknown"], 0.9),
        "SPDX-License-Identifier: " + "(" * 50_000: ("unknown", ["unknown"], 0.9),
        "Apache License, Version 2.0, or (at your option) the MIT license": (
            "apache OR mit",
            ["apache", "mit"],
            0.1,
        ),
        "MIT License. Icons or fonts: CC BY-NC 4.0": (
            "mit AND cc-by-nc",
            ["cc-by-nc", "mit"],
            0.8,
        ),
        "GNU Lesser General Public License " * 5_000: ("lgpl", ["lgpl"], 0.5),
        "Tous droits réservés": ("reserved", ["reserved"], 1),
        "a permit license, and acc by mistake": (None, [], 0),
    }
    rows = collect_by_key(scan_licenses(documents(spark, list(cases))), "text")
    assert {
        text: (row.expression, row.labels, row.score) for text, row in rows.items()
    } == cases


def test_handles_custom_notices_dirty_rows_and_empty_input(spark):
    docs = build_dirty_documents(spark, "For Staff only!", "labels", "result")
    scanned = scan_licenses(docs, {"staff only": "in-house"}).select(
        "doc_id", "labels", "notices.word", "result"
    )
    expected = ["in-house"], [1], "mine"
    assert collect_sorted_tuples(scanned) == [
        (1, *expected),
        (1, *expected),
        (None, [], [], "mine"),
        (None, *expected),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
