"""Helpers for building Spark SQL expressions from column names and numeric literals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, expr, inline, lit


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and accented characters literally."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a finite number as a full-precision double literal. Without the suffix, Spark would parse a decimal."""
    return f"({float(value)!r}d)"


def array_of(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def point(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an `array<double>`."""
    return expr(array_of(f"double({quoted(name)})" for name in features))


def explode_with_keys(keys: Iterable, *arrays: Column | str) -> Column:
    """Explode arrays into one row per key, containing the key and the corresponding element of each array."""
    return inline(arrays_zip(lit(list(keys)), *arrays))
