"""Pipeline stages that turn raw documents into training tokens, each a function of (spark, docs, data_dir).

Every stage except the last preserves its input columns, including any extra ones. All stages process texts of any
length without truncation and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size

from sparecast.llm.bpe import round_trip
from sparecast.llm.decontamination import drop_contaminated
from sparecast.llm.language_id import filter_by_language_score, train_tagger
from sparecast.llm.line_dedup import dedup_lines
from sparecast.llm.near_dedup import drop_near_duplicates
from sparecast.llm.tables import read_table
from sparecast.llm.texts import unique_column_name, sanitize_text
from sparecast.llm.vocabulary import read_ranks

_REMAINING_FRACTION_THRESHOLD = 0.2
_BOILERPLATE_CHARS = 400


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a tagger on rows with a `lang`, then drop texts that are null, lack letters or have no dominant language."""
    return filter_by_language_score(docs, train_tagger(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update `n_chars` if present.

    A document is dropped if all its lines are removed, or if it loses at least 80% of its characters and more than the
    400 allowed for a header and footer: a near duplicate would be reduced to its edited lines, which no later stage
    could detect. Null and blank texts have no lines to remove and are kept. Rows with the same id and text are
    deduplicated to one.
    """
    temp_names = {
        name: unique_column_name(docs, name.lower())
        for name in docs.columns
        if name.lower() in ("n_lines", "n_removed")
    }
    orig_length_col = unique_column_name(docs, "chars_before")
    is_mostly_removed = f"length(text) <= {_REMAINING_FRACTION_THRESHOLD} * {orig_length_col} AND {orig_length_col} - length(text) > {_BOILERPLATE_CHARS}"
    deduped = dedup_lines(
        docs.withColumnsRenamed(temp_names).withColumn(orig_length_col, length("text"))
    )
    deduped = deduped.where(
        f"n_removed = 0 OR n_removed < n_lines AND NOT ({is_mostly_removed})"
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", expr("if(n_removed > 0, length(text), n_chars)")
        )
    return deduped.drop(orig_length_col, "n_lines", "n_removed").toDF(*docs.columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster. Texts without words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the benchmark table in `data_dir`. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `ids` and a `lossless` round-trip flag. Null text is treated as empty."""
    is_lossless = col("decoded") == sanitize_text("text").cast("binary")
    return round_trip(docs, read_ranks(ranks_file)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        is_lossless.alias("lossless"),
    )
