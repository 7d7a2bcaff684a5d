"""Score documents with a word n-gram language model trained on a subset of them.

The model keeps every training n-gram, so it grows with the corpus and is never collected or broadcast.
Each block of documents instead fetches the statistics for its own n-grams and builds that part of the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from sparecast.errors import ConfigurationError
from sparecast.frames import union_all
from sparecast.llm.arrays import offsets
from sparecast.llm.backoff_automaton import BackoffAutomaton
from sparecast.llm.ngram_blocks import Block, materialize_blocks
from sparecast.llm.ngram_counts import exchange_counts, read_replies

_BYTES_PER_TOKEN = 8
_SCORES_SCHEMA = "trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    discount: float = 0.75,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Train an n-gram model on the rows where `trains` is true, and score every row.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended. Returns `doc_id`,
    `trains`, `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens` (the corpus-wide total), `base_score` and
    `score`. Both scores are log10 probabilities. `base_score` uses a unigram model with add-0.5 smoothing, including
    for the unknown token; `score` uses the n-gram model with backoff to those unigrams.

    Null text is treated as empty and has only the end token. Duplicate rows are counted and scored once per
    occurrence, and IDs may be null. With no training rows, every token is unknown and scores 0. Other columns are
    ignored. Text longer than a block produces an oversized block and is scored in full. Empty input gives empty output.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ConfigurationError(
            "The order must be at least 1, and the discount above 0 and at most 1"
        )
    blocks = materialize_blocks(docs, trains, block_bytes)
    total_tokens, train_tokens = (
        total or 0 for total in blocks.groupBy().sum("n_tokens", "train_tokens").first()
    )
    n_shards = total_tokens * _BYTES_PER_TOKEN // block_bytes + 1
    replies = exchange_counts(blocks, order, n_shards)
    vocab_size = replies[0].groupBy().sum("owned").first()[0] or 0

    def score_block(block_table, block_replies):
        block = Block(block_table)
        ngrams_by_order = block.ngrams(order)
        word_counts = read_replies(
            block_replies, ngrams_by_order[0], 1, n_shards
        ).counts
        unigram_probs = (word_counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        ngram_stats = (
            read_replies(block_replies, ngrams, n, n_shards)
            for n, ngrams in enumerate(ngrams_by_order, 1)
        )
        automaton = BackoffAutomaton(
            ngrams_by_order, ngram_stats, unigram_probs, discount
        )
        doc_starts = offsets(block.lengths)[:-1]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "trains": block.trains,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    (word_counts > 0)[block.tokens], doc_starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_starts), train_tokens),
                "base_score": np.add.reduceat(
                    np.log10(unigram_probs)[block.tokens], doc_starts
                ),
                "score": np.add.reduceat(automaton.traverse(block.tokens), doc_starts),
            }
        )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    return (
        blocks.groupBy("block")
        .cogroup(union_all(replies).groupBy("block"))
        .applyInArrow(score_block, schema)
    )
