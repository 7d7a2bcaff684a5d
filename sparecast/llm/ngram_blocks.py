"""Pack tokenized documents into blocks and extract their n-grams.

A block is one table row that holds about 8 MB of text as a sequence of word ids. An end token follows every text and
also serves as the start token of the next; n-grams never extend back past it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from sparecast.llm.arrays import (
    to_list_array,
    extend_hashes,
    offsets,
    concat_ranges,
    hash_strings,
)
from sparecast.llm.storage import materialize_table
from sparecast.llm.texts import split_into_blocks, split_lowercase_words, sanitize_text

END = 0

# Words never contain a space, so the end token cannot collide with one.
_END_TOKEN = " "


class Ngrams(NamedTuple):
    """A block's distinct n-grams of one length. `prefix` and `suffix` are indices into its (n-1)-grams."""

    hashes: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    last_word: np.ndarray
    training_counts: np.ndarray


class Block:
    """A deserialized row from `materialize_blocks`."""

    def __init__(self, row: pa.Table) -> None:
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.word_hashes = np.frombuffer(row["word_hashes"][0].as_py(), np.uint64)
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_buffer()), np.uint8
        )
        self.tokens = byte_planes.reshape(4, -1).T.copy().view(np.int32).reshape(-1)

    def ngrams(self, order: int) -> list[Ngrams]:
        """Return the n-grams of each length from 1 to `order`, with ids that are stable across calls."""
        vocab_size = len(self.word_hashes)
        is_training = np.repeat(self.trains, self.lengths)
        positions_in_doc = concat_ranges(0, self.lengths).astype(np.int32)
        root_ids = np.zeros(vocab_size, np.int32)
        counts = np.bincount(self.tokens[is_training], minlength=vocab_size)
        levels = [
            Ngrams(
                self.word_hashes,
                root_ids,
                root_ids,
                np.arange(vocab_size, dtype=np.int32),
                counts,
            )
        ]
        ids_by_end = self.tokens.copy()
        for length in range(2, order + 1):
            ends = np.flatnonzero(positions_in_doc >= length - 2)
            # Index -1 wraps around to the block's final end token, which serves as the first text's start token.
            ngram_ids, keys = pd.factorize(
                ids_by_end[ends - 1].astype(np.int64) * vocab_size + self.tokens[ends]
            )
            prefix, last_word = (
                part.astype(np.int32) for part in np.divmod(keys, vocab_size)
            )
            suffix = np.empty(len(keys), np.int32)
            suffix[ngram_ids] = ids_by_end[ends]
            ids_by_end[ends] = ngram_ids
            hashes = extend_hashes(
                levels[-1].hashes[prefix], self.word_hashes[last_word]
            )
            counts = np.bincount(
                ngram_ids[is_training[ends]], minlength=len(keys)
            ).astype(np.int32)
            levels.append(Ngrams(hashes, prefix, suffix, last_word, counts))
        return levels


def materialize_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Tokenize `docs` into a table of numbered blocks, materialized so they do not change if an executor is lost."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_block(batch[rows])
            for batch in batches
            for rows in split_into_blocks(batch["text"], block_bytes)
        )

    schema = f"""doc_ids array<{docs.schema["doc_id"].dataType.simpleString()}>, trains array<boolean>,
        lengths array<long>, word_hashes binary, tokens binary, n_tokens long, train_tokens long"""
    texts = docs.select(
        "doc_id",
        coalesce(is_training, lit(False)).alias("trains"),
        sanitize_text("text").alias("text"),
    )
    return materialize_table(
        texts.mapInArrow(pack_batches, schema).withColumn(
            "block", monotonically_increasing_id()
        )
    )


def _pack_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_lowercase_words(docs["text"])
    tokens = np.insert(words.codes + 1, offsets(words.lengths)[1:], END)
    hashes = np.concatenate(
        [hash_strings(pa.array([_END_TOKEN])), hash_strings(words.distinct)]
    )
    lengths = words.lengths + 1
    list_columns = {
        "doc_ids": docs["doc_id"],
        "trains": docs["trains"],
        "lengths": lengths,
    }
    return pa.record_batch(
        {
            **{
                name: to_list_array(values, np.array([len(docs)]))
                for name, values in list_columns.items()
            },
            "word_hashes": [hashes.tobytes()],
            # Word ids are mostly small, so their bytes compress best when grouped by significance.
            "tokens": [
                zstandard.compress(tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
            ],
            "n_tokens": [len(tokens)],
            "train_tokens": [
                int(lengths[docs["trains"].to_numpy(zero_copy_only=False)].sum())
            ],
        }
    )
