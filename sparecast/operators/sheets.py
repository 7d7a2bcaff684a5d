"""Parse manually maintained demand sheets, which have one row per item and one string column per month."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode, transform

from sparecast.errors import SchemaError
from sparecast.functions.sql import array_of, quoted
from sparecast.functions.text import normalize_join_key, parse_number
from sparecast.guards import require_columns
from sparecast.operators.demand import month_at
from sparecast.periods import Calendar, month_end

# Spanish month names used in column headers. September has two spellings.
MONTH_NUMBERS = {
    "enero": 1,
    "febrero": 2,
    "marzo": 3,
    "abril": 4,
    "mayo": 5,
    "junio": 6,
    "julio": 7,
    "agosto": 8,
    "septiembre": 9,
    "setiembre": 9,
    "octubre": 10,
    "noviembre": 11,
    "diciembre": 12,
}

_NAMED_MONTH_PATTERN = re.compile(rf"venta_({'|'.join(MONTH_NUMBERS)})_([12]\d{{3}})")
_NUMBERED_MONTH_PATTERN = re.compile(r"venta_([12]\d{3})_(0[1-9]|1[0-2])")


def parse_month_header(header: str) -> date | None:
    """Parse `venta_enero_2021` or `venta_2021_01` to a month-end date, ignoring case and accents; None if no match."""
    decomposed = unicodedata.normalize("NFKD", header.strip().lower())
    normalized = "".join(char for char in decomposed if not unicodedata.combining(char))
    if named_match := _NAMED_MONTH_PATTERN.fullmatch(normalized):
        return month_end(date(int(named_match[2]), MONTH_NUMBERS[named_match[1]], 1))
    if numbered_match := _NUMBERED_MONTH_PATTERN.fullmatch(normalized):
        return month_end(date(int(numbered_match[1]), int(numbered_match[2]), 1))
    return None


def map_month_columns(sheet: DataFrame) -> dict[date, str]:
    """Map each month in the sheet to its column name, in date order."""
    month_cols: dict[date, str] = {}
    for header in sheet.columns:
        if month := parse_month_header(header):
            if month in month_cols:
                raise SchemaError(
                    f"Columns {month_cols[month]} and {header} are the same month"
                )
            month_cols[month] = header
    if not month_cols:
        raise SchemaError(
            "The sheet has no month column, such as venta_enero_2021 or venta_2021_01"
        )
    return dict(sorted(month_cols.items()))


def get_month_range(sheet: DataFrame) -> tuple[date, ...]:
    """Return every month from the sheet's first to its last, including months that have no column."""
    months = list(map_month_columns(sheet))
    return Calendar(run_date=months[-1], history_start=months[0]).months


def clean_item_codes(sheet: DataFrame) -> DataFrame:
    """Trim `item_id` and drop rows where it is null or blank."""
    require_columns(sheet, ["item_id"], "sheet")
    return sheet.withColumn("item_id", normalize_join_key("item_id")).where(
        "item_id IS NOT NULL"
    )


def unpivot_sheet(sheet: DataFrame) -> DataFrame:
    """Unpivot to one row per sheet row and month. Non-numeric cells get `qty` 0 and `readable` false."""
    month_cols = map_month_columns(sheet)
    return (
        clean_item_codes(sheet)
        .select(
            "row_no",
            "item_id",
            posexplode(_cell_array(month_cols.values())).alias("position", "cell"),
        )
        .withColumns(
            {
                "month": month_at("position", list(month_cols)),
                "number": parse_number("cell"),
            }
        )
        .selectExpr(
            "row_no",
            "month",
            "item_id",
            "coalesce(number, 0d) AS qty",
            "number IS NOT NULL AS readable",
        )
    )


def build_sheet_history(sheet: DataFrame) -> DataFrame:
    """Sum each item's rows into one series over `get_month_range`. Months with no numeric cell are null."""
    headers = list(map(map_month_columns(sheet).get, get_month_range(sheet)))

    def sum_by_month(sql_template: str) -> Column:
        return expr(
            array_of(
                f"sum({sql_template.format(position)})"
                for position in range(len(headers))
            )
        )

    # Manually entered numbers have no fixed scale, so use a relative tolerance to detect cells that sum to zero.
    return (
        clean_item_codes(sheet)
        .select("item_id", transform(_cell_array(headers), parse_number).alias("cells"))
        .groupBy("item_id")
        .agg(
            sum_by_month("cells[{}]").alias("net"),
            sum_by_month("abs(cells[{}])").alias("gross"),
        )
        .selectExpr(
            "item_id",
            "zip_with(net, gross, (n, g) -> if(abs(n) <= 1e-14 * g, 0d, n)) AS series",
        )
    )


def _cell_array(headers: Iterable[str | None]) -> Column:
    return expr(
        array_of(
            f"string({quoted(header) if header else 'NULL'})" for header in headers
        )
    )
