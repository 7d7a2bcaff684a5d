import pytest

from sparecast.config import Scope
from sparecast.errors import KeyViolationError, SchemaError
from sparecast.frames import create_local_df
from sparecast.operators import catalogue, parameters
from tests.builders import collect_column_by_key, table, collect_sorted_tuples


def test_stock_position_excludes_out_of_stock_warehouses_by_default(spark):
    stock_df = table(
        spark,
        "warehouse_stock",
        {"item_id": "a", "warehouse": "11", "on_hand": 5},
        {"item_id": "a", "warehouse": "14", "on_hand": 0, "on_order": 9},
        {"item_id": "b", "warehouse": "11", "on_hand": 0},
        {"item_id": "c", "warehouse": "110", "on_hand": 8},
    )

    def collect_position(scope):
        return collect_sorted_tuples(
            catalogue.compute_stock_position(stock_df, scope).select(
                "item_id", "warehouse", "on_hand", "on_order"
            )
        )

    assert collect_position(Scope()) == [("a", "11", 5, 0)]
    assert collect_position(Scope(include_out_of_stock=True)) == [
        ("a", "14", 5, 9),
        ("b", "11", 0, 0),
    ]


@pytest.mark.parametrize(
    "names", [["Z"], ["AB"], ["ABC", "ABCD"], ["A_C"], ["%"], ["ÑA", "XABCDXX"]]
)
def test_brand_filter_matches_brute_force_substring_search(spark, names):
    brands = ["z", "ab", "xabcdx", "abx", "a_c", "100%", "peña", "", None]
    matched_df = catalogue.filter_brands_containing(
        table(
            spark,
            "brands",
            *(
                {"brand_id": brand_id, "brand": brand}
                for brand_id, brand in enumerate(brands)
            )
        ),
        create_local_df(spark, [(name,) for name in names], "name string"),
    )
    assert collect_sorted_tuples(matched_df) == [
        (n, b)
        for n, b in enumerate(brands)
        if b and any(name in b.upper() for name in names)
    ]


def test_coverage_targets_use_first_row_per_brand_and_flag_only_unmatched_brands(spark):
    params_df = table(
        spark,
        "brand_params",
        {"row_no": 2, "brand": "ACME", "target_months": "9"},
        {"row_no": 1, "brand": "\xa0acme", "target_months": " 4 "},
        {"row_no": 3, "brand": "VAGUE", "target_months": "3 meses"},
    )
    items_df = create_local_df(
        spark, [("Acme ",), ("Vague",), ("Acme Sur",)], "brand string"
    )
    targets_df = parameters.with_coverage_targets(items_df, params_df)
    assert collect_sorted_tuples(targets_df) == [
        ("Acme ", 4, False),
        ("Acme Sur", 0, True),
        ("Vague", 0, False),
    ]
    assert collect_sorted_tuples(parameters.find_brands_without_target(targets_df)) == [
        ("Acme Sur", 1)
    ]
    assert collect_sorted_tuples(parameters.find_duplicate_brands(params_df)) == [
        ("ACME", 1, 2, 2)
    ]
    with pytest.raises(KeyViolationError, match="ACME"):
        parameters.find_duplicate_brands(params_df, strict=True)


def test_lifecycle_join_is_null_safe_and_overwrites_existing_value(spark):
    params_df = table(
        spark,
        "lifecycle_params",
        {"row_no": 1, "category": "Seals"},
        {"row_no": 2, "category": "Seals", "lifecycle_months": 12},
        {"row_no": 3, "lifecycle_months": 60},
    )
    articles = [
        {"item_id": "a", "category": "Seals"},
        {"item_id": "b"},
        {"item_id": "c", "subcategory": "Seals"},
    ]
    items_df = table(spark, "articles", *articles).selectExpr(
        "*", "99 AS lifecycle_months"
    )
    result_df = parameters.with_lifecycle(items_df, params_df).select(
        "item_id", "matched", "lifecycle_months"
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", True, None),
        ("b", True, 60),
        ("c", False, None),
    ]


def test_template_requires_all_classification_columns(spark):
    with pytest.raises(SchemaError, match="articles.subcategory, articles.item_type"):
        parameters.lifecycle_template(
            table(spark, "articles").drop("subcategory", "item_type")
        )


def test_brand_preview_sorts_item_ids_lexicographically(spark):
    items_df = create_local_df(
        spark,
        [("X", "10"), ("X", "9"), ("X", "007"), ("x", "0")],
        "brand string, item_id string",
    )
    assert collect_column_by_key(
        catalogue.brand_preview(items_df, "X", count=2), "place"
    ) == {"007": 1, "10": 2}
