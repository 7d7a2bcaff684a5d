"""Approximate distinct counts of customers and documents, for when exact counts need too many shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_estimate, hll_union_agg

# HyperLogLog with 2^13 buckets has a standard error of about 1%. Low-cardinality sketches are small and exact.
_SKETCH_PRECISION = 13


def estimate_reach(ledger: DataFrame, items: DataFrame) -> DataFrame:
    """Count lines and estimate distinct customers and documents for `items`, at the 'item' and 'brand' levels.

    The ledger is aggregated once into per-item sketches. Merging them deduplicates customers who bought
    several items of the same brand.
    """
    sketches = ledger.groupBy("item_id").agg(
        count("*").alias("line_count"),
        expr(
            f"hll_sketch_agg(if(partner_id IS NULL, NULL, xxhash64(partner_id)), {_SKETCH_PRECISION}) AS customers"
        ),
        expr(
            f"hll_sketch_agg(xxhash64(doc_id, sign), {_SKETCH_PRECISION}) AS documents"
        ),
    )
    return (
        sketches.join(items.select("item_id", "brand"), "item_id")
        .selectExpr("*", "stack(2, 'item', item_id, 'brand', brand) AS (level, name)")
        .where("name IS NOT NULL")
        .groupBy("level", "name")
        .agg(
            F.sum("line_count").alias("line_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("customers", "documents")
            ],
        )
    )
