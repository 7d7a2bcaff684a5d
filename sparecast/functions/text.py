"""Column expressions for cleaning manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    contains,
    lit,
    nullif,
    regexp_extract,
    rlike,
    upper,
)

from sparecast.functions.numbers import finite_or_null

# The characters with Unicode's White_Space property. Spark's default trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PLAIN_NUMBER = r"\A\p{IsWhite_Space}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\p{IsWhite_Space}*+\z"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_join_key(code: Column | str) -> Column:
    """Normalize a code for use as a join key: trim whitespace, preserve case and convert empty strings to null."""
    return nullif(strip(code), lit(""))


def name_key(name: Column | str) -> Column:
    """Normalize a name for use as a join key: apply `normalize_join_key` and convert to uppercase."""
    return upper(normalize_join_key(name))


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return coalesce(rlike(text, lit(r"\P{IsWhite_Space}")), lit(False))


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Return whether the text contains `substring`, ignoring case. `%` and `_` are matched literally."""
    return contains(upper(text), upper(lit(substring)))


def parse_number(text: Column | str) -> Column:
    """Parse a finite number in ASCII digits, such as `+4`, `2.0` or `1e2`; return null for anything else.

    A plain cast is too permissive for manually entered values: it accepts `5d`, `NaN` and `inf`.
    """
    return finite_or_null(regexp_extract(text, _PLAIN_NUMBER, 1).try_cast("double"))


def party_label(code: Column, name: Column) -> Column:
    """Format a customer or seller as `code - name`, replacing nulls with empty strings."""
    return array_join(array(code.cast("string"), name), " - ", null_replacement="")
