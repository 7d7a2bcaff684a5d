"""Predefined queries that each apply one operator, with its default settings, to a full table in `data_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from sparecast.llm.bpe import round_trip
from sparecast.llm.decontamination import find_leaks, is_contaminated
from sparecast.llm.hamming_search import find_nearest_codes, sign_code
from sparecast.llm.language_id import identify_languages, train_tagger
from sparecast.llm.licenses import scan_licenses
from sparecast.llm.line_dedup import dedup_lines
from sparecast.llm.lm_scoring import score_documents
from sparecast.llm.near_dedup import duplicate_classes
from sparecast.llm.tables import read_table
from sparecast.llm.text_encoder import read_tokenizer
from sparecast.llm.token_counts import count_tokens, zipf_scores
from sparecast.llm.token_files import write_token_files
from sparecast.llm.url_filter import UrlRule, UrlPolicy, is_junk_page, classify_urls
from sparecast.llm.vocabulary import read_ranks
from sparecast.scratch import scratch_location

# Manually maintained rules that take precedence over host reputation.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Notice phrases whose counts and positions appear in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and count the lines removed from each document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    return round_trip(
        read_table(spark, data_dir, "documents"), read_ranks(ranks_file)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on an 80% split."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), trains=_fold(5) != 1
    )
    return scores.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "* EXCEPT (doc_id, trains)",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each vector whose id is divisible by 20, find the `k` nearest of all vectors by sign-bit Hamming distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), sign_code(col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.where("id % 20 = 0"), k).withColumnRenamed(
        "id", "vec_id"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to its host's junk page rate."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), is_junk_page("html"), UrlPolicy(URL_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def token_counts(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens using a ranked vocabulary."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), zipf_scores(read_ranks(ranks_file))
    )
    return counts.select("doc_id", "n_pretokens", "n_tokens", "log_prob")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and match spans."""
    matches = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.withColumn("contaminated", is_contaminated("leaks")).selectExpr(
        "doc_id", "contaminated", "size(leaks) AS n_items", "to_json(leaks) AS leaks"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and restriction score, with the count and span of `BASE_PHRASES` matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
        "expression",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents when training the tagger."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold(4).eqNullSafe(2)
    )
    return identify_languages(
        docs, train_tagger(docs.where("NOT held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "greatest(size(spans) - 1, 0) AS n_switches",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, labeled by its smallest id, and the cluster size."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Write compressed token files and return each document's offset, token count and checksum of the ids read back."""
    docs = read_table(spark, data_dir, "documents")
    location = scratch_location(spark, "tokens")
    files = write_token_files(docs, location, read_tokenizer(tokenizer_file), eos_id)
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
