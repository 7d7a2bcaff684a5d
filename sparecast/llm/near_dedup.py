"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Shingles are weighted by frequency, so a text that repeats a passage ten times is not a duplicate of that passage.
Words are split on ASCII whitespace, lowercased and stripped of punctuation; punctuation-only words are kept as is.
A text shorter than the shingle size yields one shingle. BagMinHash signatures generate candidate pairs, and every match
is verified against the full multisets. Texts and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, first, xxhash64

from sparecast.errors import ConfigurationError
from sparecast.llm.arrays import (
    to_list_array,
    extend_hashes,
    offsets,
    concat_ranges,
    row_indices,
    hash_strings,
)
from sparecast.llm.bag_minhash import compute_signatures
from sparecast.llm.linking import cluster_by_similarity
from sparecast.llm.storage import materialize_lookup, materialize_table
from sparecast.llm.texts import (
    map_blocks,
    unique_column_name,
    split_words,
    sanitize_text,
)
from sparecast.llm.union_find import find_roots

_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate detection settings. The default LSH bands miss 6 in 100,000 pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6


def duplicate_classes(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return (doc_id, class_id, class_size) for each input row, where `class_id` is the smallest id in its class.

    Classes are the connected components of the similarity graph. Null, empty and blank texts match nothing, so their
    classes contain only rows with the same id and text. Rows with null ids are regular members. Other columns are
    ignored. Texts are never truncated, and empty input returns an empty result.
    """
    members = _members(docs, similarity)
    classes = members.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    return members.join(
        materialize_lookup(classes.where("class_size > 1")), "root", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per class from `duplicate_classes`, with all its columns, choosing the smallest id (nulls last).

    Only the keys of duplicate rows are joined to the texts, so texts are not shuffled if those keys can be broadcast.
    """
    join_key = unique_column_name(docs, "document")
    members = materialize_table(_members(docs, similarity))
    first_document = expr(
        "min(struct(doc_id IS NULL, doc_id, document)).document AS document"
    )
    representatives = (
        members.groupBy("root")
        .agg(first_document)
        .selectExpr("document", "true AS is_kept")
    )
    document_counts = (
        members.groupBy("document").count().join(representatives, "document", "left")
    )
    duplicates = materialize_lookup(
        document_counts.where("count > 1 OR is_kept IS NULL").hint("rebalance")
    )

    keyed_docs = docs.withColumn(join_key, xxhash64("doc_id", "text"))
    key_column = col("document").alias(join_key)
    deduplicated = keyed_docs.join(duplicates.select(key_column), join_key, "left_anti")
    repeated_keys = duplicates.where("is_kept").select(key_column)
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(repeated_keys, join_key, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return deduplicated.drop(join_key)


def _members(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's id, document key and cluster root. All exact duplicates share a single graph node."""
    if min(similarity.shingle_words, similarity.bands, similarity.rows_per_band) < 1:
        raise ConfigurationError(f"Cannot sign texts with {similarity}")
    text = sanitize_text("text")
    band_keys = map_blocks(
        lambda texts: _band_keys(texts, similarity), text, "array<long>", _BLOCK_BYTES
    )
    shingles = map_blocks(
        lambda texts: _numbered_shingles(texts, similarity),
        text,
        "array<long>",
        _BLOCK_BYTES,
    )
    texts = docs.select("doc_id", "text", xxhash64("text").alias("node"))
    signatures = materialize_table(
        texts.select(
            "doc_id",
            "node",
            xxhash64("doc_id", "text").alias("document"),
            band_keys.alias("keys"),
        )
    )

    def compute_shingles(nodes: DataFrame) -> DataFrame:
        """Shingle each node's text, deduplicating before any shuffle. If `nodes` is broadcast, Spark still joins first."""
        node_texts = (
            texts.groupBy("node")
            .agg(first("text").alias("text"))
            .join(nodes, "node", "left_semi")
        )
        return node_texts.select("node", shingles.alias("content"))

    buckets = signatures.dropDuplicates(["node"]).select(
        "node", explode("keys").alias("bucket")
    )
    forest = cluster_by_similarity(
        buckets, compute_shingles, lambda content: content, similarity.threshold
    )
    return find_roots(
        signatures.selectExpr(
            "doc_id", "document", "if(size(keys) > 0, node, document) AS node"
        ),
        forest,
    )


def _count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their frequencies in that text, and the distinct count per text."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"\pP+", "")
    hashes = hash_strings(
        pc.if_else(pc.equal(normalized, ""), words.distinct, normalized)
    )[words.codes]
    widths = np.minimum(words.lengths, shingle_words)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    text_indices = row_indices(counts)
    starts = concat_ranges(offsets(words.lengths)[:-1], counts)
    shingles = hashes[starts]
    widths = widths[text_indices]
    for word_offset in range(1, shingle_words):
        shingles = np.where(
            word_offset < widths,
            extend_hashes(shingles, hashes.take(starts + word_offset, mode="clip")),
            shingles,
        )
    for text_shingles in np.split(shingles, offsets(counts)[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    weights = np.diff(np.flatnonzero(is_first), append=len(is_first))
    return (
        shingles[is_first],
        weights,
        np.bincount(text_indices[is_first], minlength=len(texts)),
    )


def _band_keys(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    shingles, weights, lengths = _count_shingles(texts, similarity.shingle_words)
    signatures = compute_signatures(
        shingles,
        weights,
        lengths[lengths > 0],
        similarity.bands * similarity.rows_per_band,
    )
    keys = np.arange(similarity.bands, dtype=np.uint64)
    for row in np.split(signatures.view(np.uint64), similarity.rows_per_band, axis=1):
        keys = extend_hashes(keys, row)
    return to_list_array(
        keys.reshape(-1).view(np.int64), (lengths > 0) * similarity.bands
    )


def _numbered_shingles(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Hash each shingle with its occurrence index, so that set overlap equals the original multiset overlap."""
    shingles, weights, lengths = _count_shingles(texts, similarity.shingle_words)
    occurrence_hashes = extend_hashes(
        np.repeat(shingles, weights), concat_ranges(0, weights)
    )
    return to_list_array(
        occurrence_hashes.view(np.int64), np.diff(offsets(weights)[offsets(lengths)])
    )
