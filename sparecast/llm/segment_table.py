"""A multi-index hashing shard: the hash table of one 16-bit segment, restricted to values with a common bit prefix."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from sparecast.llm.arrays import offsets, concat_ranges, run_starts, slices_by_weight

SEGMENT_BITS = 16

_PAIRS_PER_BATCH = 1 << 16


@cache
def flips(bits: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip exactly `radius` of the lowest `bits` bits."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == radius)


class SegmentTable:
    """A hash table of codes sharing the first `cell_bits` bits of `segment`. Code matrices have a row per segment."""

    def __init__(
        self, segment: int, cell_bits: int, ids: np.ndarray, codes: np.ndarray
    ) -> None:
        self._segment = segment
        self._low_bits = SEGMENT_BITS - cell_bits
        cells, slots = self._address(codes)
        order = np.argsort(slots, kind="stable")
        self._cell = cells[0]
        self._ids = ids[order]
        self._codes = codes.take(order, axis=1)
        self._starts = offsets(np.bincount(slots, minlength=1 << self._low_bits))

    def search(
        self, queries: np.ndarray, bounds: np.ndarray, radii: range, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query indices, ids, distances) of verified matches within each query's bound, including its top `k`.

        Probing segment s of m at radius r is step r * m + s. A row is emitted only at the first step that finds it,
        which avoids duplicates across tables and radii. That step never exceeds the row's Hamming distance.
        """
        n_segments = len(queries)
        for radius in radii:
            step = radius * n_segments + self._segment
            for query_idx, row_idx in self._candidates(queries, bounds >= step, radius):
                segment_distances = np.bitwise_count(
                    self._codes.take(row_idx, axis=1) ^ queries.take(query_idx, axis=1)
                )
                distances = segment_distances.sum(axis=0, dtype=np.int32)
                matches = np.flatnonzero(distances <= bounds.take(query_idx))
                steps = (
                    segment_distances[:, matches].astype(np.int64) * n_segments
                    + np.arange(n_segments)[:, None]
                )
                new_matches = matches[steps.min(axis=0) == step]
                yield _top_k_per_query(
                    query_idx[new_matches],
                    self._ids[row_idx[new_matches]],
                    distances[new_matches],
                    k,
                )

    def _address(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(codes[self._segment].astype(np.int64), 1 << self._low_bits)

    def _candidates(
        self, queries: np.ndarray, is_active: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the indices of queries and rows whose segments differ in `radius` bits, counting the cell prefix."""
        cells, slots = self._address(queries)
        remaining_radius = radius - np.bitwise_count(cells ^ self._cell).astype(
            np.int64
        )
        for low_radius in range(min(radius, self._low_bits) + 1):
            masks = flips(self._low_bits, low_radius)
            selected = np.flatnonzero(is_active & (remaining_radius == low_radius))
            for batch in slices_by_weight(
                np.full(len(selected), len(masks)), _PAIRS_PER_BATCH
            ):
                query_idx = np.repeat(selected[batch], len(masks))
                probes = (slots[selected[batch], None] ^ masks).reshape(-1)
                starts = self._starts[probes]
                sizes = self._starts[probes + 1] - starts
                for chunk in slices_by_weight(sizes, _PAIRS_PER_BATCH):
                    yield np.repeat(query_idx[chunk], sizes[chunk]), concat_ranges(
                        starts[chunk], sizes[chunk]
                    )


def _top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, distances, query_idx))
    top_k = order[
        concat_ranges(0, np.diff(run_starts(query_idx[order]), append=len(order))) < k
    ]
    return query_idx[top_k], ids[top_k], distances[top_k]
