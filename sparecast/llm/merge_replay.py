"""Vectorized application of byte-pair encoding (BPE) merges to a batch of words.

The words are concatenated into a single linked list of tokens. An inverted index maps each mergeable pair to its
positions across all words. Pairs are processed in rank order; each merge is applied at all its positions at once, and
only the adjacent pairs are reindexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparecast.llm.arrays import to_list_array, offsets, run_starts

# Marks word boundaries and tokens removed by a merge; never part of a mergeable pair.
_TOMBSTONE = -1
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """A BPE vocabulary in which a token's id is its rank, and two tokens merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T.copy()

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE
        ).astype(np.int32)


def replay_merges(words: pa.Array, table: MergeTable) -> pa.ListArray:
    """Return the token ids of each word. A word already in the vocabulary is encoded as a single token."""
    return _MergeReplayer(words, table).run()


class _PairIndex:
    """Pair positions indexed by rank. Uses lazy deletion, so callers must skip stale entries."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._waiting)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _NO_MERGE]
        )
        positions = entries.astype(np.int32)
        ranks = entries >> 32
        starts = run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(entries)], strict=False
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._waiting, rank)
            self._positions[rank].append(positions[start:end])

    def take_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._waiting)
        positions = np.sort(np.concatenate(self._positions.pop(rank)))
        return rank, positions[run_starts(positions)]


class _MergeReplayer:
    def __init__(self, words: pa.Array, table: MergeTable) -> None:
        self.table = table
        lengths = pc.binary_length(words).to_numpy()
        starts = offsets(lengths)
        whole_word_ids = (
            pc.index_in(words, table.tokens).fill_null(_TOMBSTONE).to_numpy()
        )
        tokens = table.byte_ids[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        tokens[np.repeat(whole_word_ids != _TOMBSTONE, lengths)] = _TOMBSTONE
        tokens[starts[:-1][whole_word_ids != _TOMBSTONE]] = whole_word_ids[
            whole_word_ids != _TOMBSTONE
        ]

        self.tokens = np.insert(tokens, starts, _TOMBSTONE)
        self.word_bounds = starts + np.arange(len(starts))
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        self.pair_ranks = table.rank_of(self.tokens, np.roll(self.tokens, -1))
        self.index = _PairIndex()
        self.index.add(positions, self.pair_ranks)

    def run(self) -> pa.ListArray:
        while self.index:
            rank, positions = self.index.take_lowest()
            positions = positions[self.pair_ranks[positions] == rank]
            if len(positions):
                self._merge(rank, positions)
        is_token = self.tokens != _TOMBSTONE
        return to_list_array(
            self.tokens[is_token], np.diff(offsets(is_token)[self.word_bounds])
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left = self._without_overlaps(positions)
        right = self.next[left]
        # Find the neighbouring tokens each merge would have if the merges were applied sequentially from left to right.
        prev_tokens = self.tokens[self.previous[left]]
        next_tokens = self.tokens[self.next[right]]
        prev_tokens[1:][self.previous[left[1:]] == right[:-1]] = rank
        prev_ranks = self.table.rank_of(prev_tokens, rank)
        next_ranks = self.table.rank_of(rank, next_tokens)

        # A merge can create a lower-ranked pair, which takes priority, so defer the remaining merges in that word.
        preempting = left[np.minimum(prev_ranks, next_ranks) < rank]
        if len(preempting):
            deferred = positions[self._follow_in_word(positions, preempting)]
            self.index.add(deferred, self.pair_ranks[deferred])
            is_ready = ~self._follow_in_word(left, preempting)
            left = left[is_ready]
            right = right[is_ready]
            prev_ranks = prev_ranks[is_ready]
            next_ranks = next_ranks[is_ready]

        self.tokens[left], self.tokens[right] = rank, _TOMBSTONE
        self.next[left] = self.next[right]
        self.previous[self.next[left]] = left
        self.pair_ranks[right], self.pair_ranks[left] = _NO_MERGE, next_ranks
        self.pair_ranks[self.previous[left]] = prev_ranks
        updated_positions = np.concatenate([self.previous[left], left])
        self.index.add(updated_positions, self.pair_ranks[updated_positions])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs, keeping every other pair in a run such as "aaaa"."""
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _follow_in_word(
        self, positions: np.ndarray, marker_positions: np.ndarray
    ) -> np.ndarray:
        word_start = self.word_bounds[self.word_bounds.searchsorted(positions) - 1]
        return marker_positions.searchsorted(positions) > marker_positions.searchsorted(
            word_start
        )
