"""Compute corpus-wide statistics for each block's n-grams without building a central n-gram table.

Each block sends its distinct n-grams and their local counts to shards, partitioned by 64-bit hash. Each shard sums the
counts per n-gram and replies to every block in request order. A block sends each n-gram once regardless of frequency,
and the shard count is chosen so that each shard receives about one block of data.

An n-gram's statistics are its count and its number of distinct followers. To count each follower once, the shard assigns
every n-gram an owner block, which counts it as a follower of its prefix. The longest n-grams are therefore processed first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparecast.llm.arrays import offsets, run_starts
from sparecast.llm.ngram_blocks import Block, Ngrams
from sparecast.llm.storage import materialize_table

# Each value in a message is encoded as one byte in `small`. Values that overflow are stored in `large`.
_REQUEST_SCHEMA = "shard long, block long, hashes binary, small binary, large binary"
_REPLY_SCHEMA = (
    "shard long, block long, length long, owned long, small binary, large binary"
)
_OVERFLOW = 255
# The shard id already encodes part of the hash. Six more bytes distinguish a shard's ~1M n-grams at any corpus size.
_KEY_BYTES = 6


class NgramStatistics(NamedTuple):
    """Statistics for one block's n-grams of one length, aggregated over the training texts of all blocks."""

    counts: np.ndarray
    followers: np.ndarray
    owned: np.ndarray


def exchange_counts(blocks: DataFrame, order: int, num_shards: int) -> list[DataFrame]:
    """Aggregate n-gram counts by shard and return the materialized replies for each length from 1 to `order`."""

    def build_initial_requests(batches):
        for batch in batches:
            for row_index in range(len(batch)):
                block = Block(pa.table(batch.slice(row_index, 1)))
                longest_ngrams = block.ngrams(order)[-1]
                yield from _build_requests(
                    block,
                    longest_ngrams,
                    np.zeros_like(longest_ngrams.prefix),
                    num_shards,
                ).to_batches()

    def build_next_requests(longer_replies: DataFrame, length: int) -> DataFrame:
        def build_block_requests(row, replies):
            block = Block(row)
            *_, ngrams, longer_ngrams = block.ngrams(length + 1)
            is_owned = read_replies(
                replies, longer_ngrams, length + 1, num_shards
            ).owned
            return _build_requests(
                block,
                ngrams,
                np.bincount(
                    longer_ngrams.prefix[is_owned], minlength=len(ngrams.prefix)
                ),
                num_shards,
            )

        return (
            blocks.groupBy("block")
            .cogroup(longer_replies.groupBy("block"))
            .applyInArrow(build_block_requests, _REQUEST_SCHEMA)
        )

    def aggregate_requests(requests: DataFrame, length: int) -> DataFrame:
        return materialize_table(
            requests.groupBy("shard").applyInArrow(
                lambda shard: _build_replies(shard, length), _REPLY_SCHEMA
            ),
            "zstd",
        )

    replies = [
        aggregate_requests(
            blocks.mapInArrow(build_initial_requests, _REQUEST_SCHEMA), order
        )
    ]
    for length in range(order - 1, 0, -1):
        replies.insert(
            0, aggregate_requests(build_next_requests(replies[0], length), length)
        )
    return replies


def read_replies(
    replies: pa.Table, ngrams: Ngrams, length: int, num_shards: int
) -> NgramStatistics:
    """Decode one block's replies and reorder them to match its n-grams."""
    stats = np.empty((len(ngrams.hashes), 2), np.int64)
    stats[_route_to_shards(ngrams, num_shards)[0]] = _unpack(
        replies.filter(pc.field("length") == length).sort_by("shard")
    )
    return NgramStatistics(
        stats[:, 0] >> 1, stats[:, 1].copy(), (stats[:, 0] & 1).astype(bool)
    )


def _route_to_shards(ngrams: Ngrams, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the n-grams by shard, and the shard ids in that order."""
    shard_ids = (ngrams.hashes % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    sort_indices = np.argsort(shard_ids, kind="stable")
    return sort_indices, shard_ids[sort_indices]


def _build_requests(
    block: Block, ngrams: Ngrams, follower_counts: np.ndarray, num_shards: int
) -> pa.Table:
    sort_indices, shard_ids = _route_to_shards(ngrams, num_shards)
    starts = run_starts(shard_ids)
    bounds = np.append(starts, len(shard_ids))
    keys = ngrams.hashes[sort_indices].view(np.uint8).reshape(-1, 8)[:, -_KEY_BYTES:]
    return pa.table(
        {
            "shard": shard_ids[starts].astype(np.int64),
            "block": np.full(len(starts), block.number),
            "hashes": _to_binary_array(keys.reshape(-1), bounds * _KEY_BYTES),
            **_pack(
                np.column_stack(
                    [
                        ngrams.training_counts[sort_indices],
                        follower_counts[sort_indices],
                    ]
                ),
                bounds,
            ),
        }
    )


def _build_replies(requests: pa.Table, length: int) -> pa.Table:
    """Aggregate one shard. An n-gram seen in training is owned by its first requester, flagged in the count's low bit."""
    keys = _from_binary_array(requests["hashes"], np.uint8).reshape(-1, _KEY_BYTES)
    ngram_ids, _ = pd.factorize(
        np.pad(keys, ((0, 0), (0, 8 - _KEY_BYTES))).view(np.uint64).reshape(-1)
    )
    counts, follower_counts = (
        np.bincount(ngram_ids, column).astype(np.int64)[ngram_ids]
        for column in _unpack(requests).T
    )
    is_owned = (counts > 0) & (
        np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
    )
    bounds = offsets(pc.binary_length(requests["hashes"]).to_numpy() // _KEY_BYTES)
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "length": np.full(len(requests), length),
            "owned": np.diff(offsets(is_owned)[bounds]),
            **_pack(np.column_stack([counts << 1 | is_owned, follower_counts]), bounds),
        }
    )


def _pack(stats: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    values, bounds = stats.reshape(-1), bounds * 2
    overflow_indices = np.flatnonzero(values >= _OVERFLOW)
    return {
        "small": _to_binary_array(
            np.minimum(values, _OVERFLOW).astype(np.uint8), bounds
        ),
        "large": _to_binary_array(
            values[overflow_indices].astype(np.int64),
            overflow_indices.searchsorted(bounds),
        ),
    }


def _unpack(messages: pa.Table) -> np.ndarray:
    values = _from_binary_array(messages["small"], np.uint8).astype(np.int64)
    values[values == _OVERFLOW] = _from_binary_array(messages["large"], np.int64)
    return values.reshape(-1, 2)


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _from_binary_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
