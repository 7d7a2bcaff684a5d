import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from sparecast.llm import queries
from sparecast.llm.lm_scoring import score_documents
from tests.builders import collect_column_by_key, collect_sorted_tuples
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    run_sql,
    build_dirty_documents,
    split_words,
)


class ReferenceModel:
    """N-gram model that directly implements the recursive definition of interpolated absolute discounting."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for history, token in (ngram for text in texts for ngram in self.events(text)):
            for start in range(len(history) + 1):
                self.followers[history[start:]][token] += 1

    def events(self, text):
        tokens = ("start", *split_words(text), "end")
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        counts = self.followers[history]
        if not history:
            return (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        backoff_prob = self.probability(history[1:], token)
        return (
            (max(counts[token] - 0.75, 0) + 0.75 * len(counts) * backoff_prob)
            / counts.total()
            if counts
            else backoff_prob
        )

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model_across_blocks_and_shards(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randint(0, 400)))
        for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, "Again " * 3_000]
    reference = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], order
    )
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability((b"w1", b"w2")[: order - 1], token)
        for token in vocabulary
    ) == pytest.approx(1)

    scored = score_documents(
        documents(spark, texts), expr("doc_id % 4 > 0"), order, block_bytes=4_000
    )
    assert collect_column_by_key(scored, "score", key="doc_id") == pytest.approx(
        dict(enumerate(map(reference.score, texts)))
    )


def test_base_columns_match_reference_sql(spark, corpus_dir):
    doc_ids = [doc["doc_id"] for doc in read_rows(corpus_dir, "documents")]
    training = pa.table(
        {
            "doc_id": [
                doc_id
                for doc_id in doc_ids
                if zlib.crc32(str(doc_id).encode()) % 5 != 1
            ]
        }
    )
    expected = run_sql("unigram_scores", corpus_dir, training=training)
    assert_same_table(
        queries.lm_scores(spark, corpus_dir).select(expected.column_names), expected
    )


def test_handles_dirty_rows_empty_training_set_and_empty_input(spark):
    docs = build_dirty_documents(spark, "a b", "trains", "block", "score")
    scored = score_documents(docs, col("doc_id") == 1, order=2)
    counts = collect_sorted_tuples(
        scored.select("doc_id", "n_tokens", "n_known", "train_tokens")
    )
    assert counts == [(1, 3, 3, 6), (1, 3, 3, 6), (None, 1, 1, 6), (None, 3, 3, 6)]
    assert set(
        collect_sorted_tuples(
            score_documents(docs, lit(False)).select("n_known", "base_score", "score")
        )
    ) == {(0, 0, 0)}
    assert score_documents(documents(spark, []), lit(True)).collect() == []
