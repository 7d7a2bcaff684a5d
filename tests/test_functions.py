import numpy as np
from pyspark.sql.functions import isnull

from sparecast.frames import create_local_df
from sparecast.functions import numbers, text


def evaluate_function(spark, function, values, data_type):
    rows = (
        create_local_df(spark, [(value,) for value in values], f"value {data_type}")
        .select(function("value"))
        .collect()
    )
    return [row[0] for row in rows]


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid_cases = {
        "+4": 4,
        "2.0": 2,
        "1e2": 100,
        "-.5": -0.5,
        "3.": 3,
        "\xa07\t": 7,
        "1E-1\n": 0.1,
    }
    invalid_inputs = [
        "",
        " ",
        "1,5",
        "5d",
        "5f",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "1 2",
        ".",
        "e3",
        "\u0661",
        None,
    ]
    assert evaluate_function(spark, text.parse_number, valid_cases, "string") == list(
        valid_cases.values()
    )
    assert set(
        evaluate_function(spark, text.parse_number, invalid_inputs, "string")
    ) == {None}


def test_strip_and_has_content_agree_on_every_character(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    is_whitespace = [character in text.WHITE_SPACE for character in characters]
    assert [
        not has_content
        for has_content in evaluate_function(
            spark, text.has_content, characters, "string"
        )
    ] == is_whitespace
    assert [
        stripped == ""
        for stripped in evaluate_function(spark, text.strip, characters, "string")
    ] == is_whitespace


def test_name_key_preserves_inner_spaces_and_accents(spark):
    assert evaluate_function(
        spark, text.name_key, ["\tpeña sur\xa0", " ", None], "string"
    ) == ["PEÑA SUR", None, None]


def test_rounding_matches_numpy(spark):
    values = [1.015, 8.345, 0.125, 0.375, -2.675]
    assert (
        evaluate_function(
            spark, lambda value: numbers.round_half_even(value, 2), values, "double"
        )
        == np.round(values, 2).tolist()
    )


def test_whole_units_ignores_float_error_but_rounds_up_small_demand(spark):
    actual = evaluate_function(
        spark,
        numbers.whole_units,
        [13.000000000000002, 13.000001, 0.0014, -2.5],
        "double",
    )
    assert actual == [13, 14, 1, 0]


def test_offsetting_quantities_sum_to_exactly_zero(spark):
    quantities_df = create_local_df(
        spark, [(0.1,), (0.2,), (-0.3,), (None,)], "qty double"
    )
    assert quantities_df.agg(numbers.quantity_sum("qty")).first()[0] == 0
    assert (
        quantities_df.where(isnull("qty")).agg(numbers.quantity_sum("qty")).first()[0]
        == 0
    )
