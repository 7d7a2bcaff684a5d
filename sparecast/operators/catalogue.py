"""Item catalogue operators: planning scope, stock positions and prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    element_at,
    explode,
    expr,
    lit,
    substring,
)

from sparecast.config import Scope
from sparecast.functions.numbers import quantity_sum
from sparecast.functions.text import contains_ignoring_case
from sparecast.operators.ranking import rank_globally, top_n_per_group

STOCK_QUANTITIES = ("on_hand", "committed_qty", "on_order")
STOCK_LIMITS = ("avg_cost", "min_stock", "max_stock")

_PREFIX_LENGTH = 3


def filter_named_brands(brands: DataFrame) -> DataFrame:
    return brands.where("trim(brand) <> ''")


def get_active_items(articles: DataFrame, brands: DataFrame) -> DataFrame:
    """Return the purchasable, inventoried and sellable articles of `brands`, joined with their brand name."""
    active_condition = "sellable = 'Y' AND purchasable = 'Y' AND inventoried = 'Y' AND is_valid = 'Y' AND frozen = 'N'"
    return articles.where(active_condition).join(
        filter_named_brands(brands), "brand_id"
    )


def filter_brands_containing(brands: DataFrame, names: DataFrame) -> DataFrame:
    """Return the brands whose upper-cased name contains at least one of the upper-case `name` values.

    A brand can only contain a name if it contains that name's prefix. An equi-join on the prefix therefore finds
    every match without a cross join.
    """
    ngrams_sql = (
        f"array_distinct(flatten(transform(sequence(1, {_PREFIX_LENGTH}), width -> "
        "transform(sequence(1, length(text)), start -> substring(text, start, width)))))"
    )
    matches = (
        brands.selectExpr("brand_id", "upper(brand) AS text")
        .withColumn("fragment", explode(expr(ngrams_sql)))
        .join(
            names.withColumn("fragment", substring("name", 1, _PREFIX_LENGTH)),
            "fragment",
        )
        .where("contains(text, name)")
    )
    return brands.join(matches, "brand_id", "left_semi")


def filter_stock(stock: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Filter stock to the warehouses in scope, dropping out-of-stock rows unless the scope includes them."""
    scoped_stock = stock.where(col("warehouse").isin(*scope.warehouses))
    return (
        scoped_stock
        if scope.include_out_of_stock
        else scoped_stock.where("on_hand > 0")
    )


def compute_stock_position(stock: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Aggregate `filter_stock` rows per item: sum the quantities and take the max warehouse code, cost and limits."""
    # Aggregating the code's rank instead of the string keeps this a hash aggregation.
    warehouse_codes = lit(sorted(scope.warehouses))
    max_warehouse = element_at(
        warehouse_codes,
        F.max(array_position(warehouse_codes, col("warehouse"))).cast("int"),
    )
    return (
        filter_stock(stock, scope)
        .groupBy("item_id")
        .agg(
            max_warehouse.alias("warehouse"),
            *[quantity_sum(name).alias(name) for name in STOCK_QUANTITIES],
            *[expr(f"double(max({name})) AS {name}") for name in STOCK_LIMITS],
        )
    )


def planned_items(
    articles: DataFrame,
    brands: DataFrame,
    stocked_names: DataFrame,
    stock: DataFrame,
    scope: Scope = Scope(),
) -> DataFrame:
    """Inner-join the active items of stocked brands to their stock position, keeping all catalogue columns."""
    items = get_active_items(articles, filter_brands_containing(brands, stocked_names))
    return items.join(compute_stock_position(stock, scope), "item_id")


def pivot_prices(prices: DataFrame, price_lists: Sequence[int]) -> DataFrame:
    """Pivot prices to one row per item and one `price_<list>` column per price list."""
    return (
        prices.where(col("price_list").isin(*price_lists))
        .groupBy("item_id")
        .agg(
            *[
                expr(
                    f"max(price) FILTER (WHERE price_list = {list_id}) AS price_{list_id}"
                )
                for list_id in price_lists
            ]
        )
    )


def with_group_names(items: DataFrame, groups: DataFrame) -> DataFrame:
    return items.join(groups.select("group_id", "group_name"), "group_id", "left")


def warehouse_listing(
    items: DataFrame,
    stock: DataFrame,
    prices: DataFrame,
    brand_substring: str,
    scope: Scope = Scope(),
) -> DataFrame:
    """Return costs, stock limits and prices per warehouse and item, for brands containing `brand_substring`."""
    return (
        items.where(contains_ignoring_case("brand", brand_substring))
        .join(filter_stock(stock, scope), "item_id")
        .join(pivot_prices(prices, scope.price_lists), "item_id", "left")
        .select(
            "item_id",
            "warehouse",
            "description",
            "group_name",
            "uom",
            "brand",
            "last_purchase_date",
            "last_purchase_price",
            "min_order_qty",
            "avg_cost",
            *STOCK_QUANTITIES,
            "min_stock",
            "max_stock",
            *[f"price_{list_id}" for list_id in scope.price_lists],
        )
    )


def count_items_by_brand(articles: DataFrame, brands: DataFrame) -> DataFrame:
    """Rank the named brands by article count, including inactive articles."""
    counts = (
        articles.groupBy("brand_id")
        .agg(F.count("*").alias("items"))
        .join(filter_named_brands(brands), "brand_id")
    )
    ranked = rank_globally(counts, [desc("items"), "brand", "brand_id"])
    return ranked.selectExpr("brand_id", "brand", "items", "int(place) AS place")


def brand_preview(
    items: DataFrame, brand: str | None = None, count: int = 10
) -> DataFrame:
    """Return the first `count` items by `item_id` for `brand`, or for each named brand if none is given."""
    filtered_items = (
        filter_named_brands(items)
        if brand is None
        else items.where(col("brand") == brand)
    )
    return top_n_per_group(filtered_items, ["brand"], ["item_id"], count)
