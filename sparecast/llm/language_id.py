"""Word-level language identification for documents, with support for code-switched text."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, xxhash64

from sparecast.frames import collect_bounded, create_lookup_df
from sparecast.guards import require_columns
from sparecast.llm.language_tagger import UNDETERMINED, LanguageTagger
from sparecast.llm.storage import materialize_table
from sparecast.llm.texts import map_blocks, sanitize_text, with_struct_fields

# Task memory scales with words times languages, so the block size shrinks as languages are added.
_BLOCK_BYTES_TIMES_LANGUAGES = 24 << 20
_EXTRA_SAMPLES = 100
_LETTER_PATTERN = r"\p{L}"
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling and training parameters. Each language contributes up to `texts_per_language` distinct, full texts."""

    texts_per_language: int = 400
    max_languages: int = 256
    epochs: int = 2
    seed: int = 42


def train_tagger(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageTagger:
    """Train a tagger on a sample of the rows with a non-null `lang` and at least one letter in `text`.

    Sampling is hash-based, so duplicates, ids and row order do not affect the model.
    """
    require_columns(docs, ["lang", "text"], "documents")
    sample_hash = xxhash64(lit(settings.seed), "lang", "text").alias("draw")
    lang = col("lang").cast("string")
    labelled = docs.where(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    ).select(lang, "text", sample_hash)
    selected_hashes = _sample_lowest_hashes(
        materialize_table(labelled.select("lang", "draw").distinct()), settings
    )
    sample = (
        labelled.join(selected_hashes, "draw")
        .select("draw", "lang", sanitize_text("text").alias("text"))
        .distinct()
    )
    _, languages, texts = (
        column.combine_chunks() for column in sample.toArrow().sort_by("draw").columns
    )
    return LanguageTagger.fit(texts, languages, settings.epochs, settings.seed)


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed from `text` only.

    `lang_pred` is the language with the largest expected fraction of words, with ties broken alphabetically, and
    `score` is that fraction. `spans` lists the contiguous single-language spans, using zero-based positions among the
    words that contain a letter. Null texts and texts without letters get `und`, a score of 0 and no spans, as do all
    texts if the tagger has no languages. Rows are processed independently and never truncated, and empty input gives
    empty output. Other columns are preserved unless an output column of the same name overwrites them.
    """
    return with_struct_fields(docs, _predict_languages(tagger))


def filter_by_language_score(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows whose dominant language scores at least `min_score`, preserving the input schema.

    The default threshold keeps bilingual texts. If the tagger has no languages, only texts without letters are dropped.
    """
    if not tagger.languages:
        return docs.where(col("text").rlike(_LETTER_PATTERN))
    prediction = _predict_languages(tagger)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _sample_lowest_hashes(hashes: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Select the lowest hashes per language. Hashes are uniform, so a count-based cutoff avoids ranking on executors."""
    spark = hashes.sparkSession
    sample_size = settings.texts_per_language
    counts = collect_bounded(
        hashes.groupBy("lang").count(), settings.max_languages, "languages"
    )
    hashes_with_counts = hashes.join(
        create_lookup_df(spark, counts, "lang string, texts long"), "lang"
    )
    candidates = sorted(
        hashes_with_counts.where(
            f"(draw / pow(2, 64) + 0.5) * texts <= {sample_size + _EXTRA_SAMPLES}"
        ).collect()
    )
    lowest_hashes = (
        (row.draw,)
        for _, rows in groupby(candidates, lambda row: row.lang)
        for row in islice(rows, sample_size)
    )
    return create_lookup_df(spark, lowest_hashes, "draw long")


def _predict_languages(tagger: LanguageTagger) -> Column:
    block_bytes = _BLOCK_BYTES_TIMES_LANGUAGES // max(len(tagger.languages), 4)
    return map_blocks(tagger.tag, sanitize_text("text"), _RESULT_SCHEMA, block_bytes)
