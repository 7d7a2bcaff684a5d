"""Detect benchmark contamination in documents, including reformatted or lightly edited passages.

The benchmark's q-gram index is shipped to the executors, so searching does not shuffle the documents. A benchmark too
large for one index is partitioned, with one document scan per partition. Only the matches are materialized, then
joined back once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    exists,
    explode,
    expr,
    length,
    sort_array,
    xxhash64,
)

from sparecast.errors import ConfigurationError
from sparecast.frames import union_all
from sparecast.llm.qgram_filter import MatchSettings, QGramIndex
from sparecast.llm.storage import materialize_table
from sparecast.llm.texts import map_blocks, unique_column_name, sanitize_text

INDEX_CHARS = 4_000_000

_BLOCK_BYTES = 2 << 20
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, edits: long, start: long, end: long, short: boolean>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    index_chars: int = INDEX_CHARS,
    output: str = "leaks",
) -> DataFrame:
    """Add an array column with one (item_id, edits, start, end, short) struct per benchmark item matched in `text`.

    `edits` is the edit distance of the closest passage. [start, end) is the zero-based span from the first to the last
    matched character; for a `short` item it covers the first occurrence. Items with identical text are deduplicated to
    their smallest id. Null and empty texts on either side never match, and texts are never truncated. Rows are
    processed independently. Other columns are preserved, except that an existing `output` column is overwritten.
    Either input may be empty.
    """
    if not (
        1 <= settings.q <= settings.passage_chars and 0 <= settings.error_rate < 0.5
    ):
        raise ConfigurationError(f"Cannot search with {settings}")

    def build_leaks_column(partition: DataFrame) -> Column:
        items = partition.toArrow().sort_by("item_id")
        index = QGramIndex(
            items["item_id"].combine_chunks(), items["text"].combine_chunks(), settings
        )
        return map_blocks(
            index.leaks, sanitize_text("text"), _LEAKS_SCHEMA, _BLOCK_BYTES
        )

    partitions = _partition_benchmark(benchmark, index_chars)
    if len(partitions) == 1:
        return docs.withColumn(output, build_leaks_column(partitions[0]))

    text_hash = xxhash64(sanitize_text("text"))
    join_key = unique_column_name(docs, "text_hash")
    matches_col = unique_column_name(docs, "found")
    matches = [
        materialize_table(
            docs.select(
                text_hash.alias(join_key),
                explode(build_leaks_column(partition)).alias("leak"),
            ).distinct()
        )
        for partition in partitions
    ]
    leaks_by_hash = (
        union_all(matches)
        .groupBy(join_key)
        .agg(sort_array(collect_list("leak")).alias(matches_col))
    )
    joined = docs.withColumn(join_key, text_hash).join(
        materialize_table(leaks_by_hash), join_key, "left"
    )
    return joined.withColumn(
        output, coalesce(matches_col, array().cast(_LEAKS_SCHEMA))
    ).drop(*{join_key, matches_col} - {output})


def is_contaminated(leaks: Column | str) -> Column:
    """Check whether `text` is contaminated. Short items can match by chance, so they must cover at least half of it."""
    return exists(
        leaks,
        lambda leak: ~leak.short | (2 * (leak.end - leak.start) >= length("text")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop contaminated documents, preserving the input schema."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, benchmark, settings, output=leaks_col)
        .where(~is_contaminated(leaks_col))
        .drop(leaks_col)
    )


def _partition_benchmark(benchmark: DataFrame, index_chars: int) -> list[DataFrame]:
    """Deduplicate items and hash them into one or more partitions of about `index_chars` characters each."""
    items = materialize_table(
        benchmark.groupBy(sanitize_text("text").alias("text")).agg(
            expr("bigint(min(item_id)) AS item_id")
        )
    )
    num_partitions = math.ceil(
        (items.selectExpr("sum(length(text))").first()[0] or 1) / index_chars
    )
    return [
        items.where(f"pmod(xxhash64(text), {num_partitions}) = {partition_id}")
        for partition_id in range(num_partitions)
    ]
