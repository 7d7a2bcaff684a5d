"""BagMinHash (Ertl, 2018): signatures whose components match with probability equal to the weighted Jaccard similarity.

Weights are integers. Each element has a unit-rate Poisson process for each weight level 1, 2, 3, ..., and a bag uses
the processes up to that element's weight. Each point is assigned to a random component, which keeps the minimum time.
Levels are not simulated individually: one process represents a range of levels, and is split in half only while its
next point can still lower the signature. Random values depend only on the element and the range, never on the bag.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sparecast.llm.arrays import (
    GOLDEN_GAMMA,
    extend_hashes,
    mix64,
    concat_ranges,
    row_indices,
)


class _PoissonProcesses(NamedTuple):
    """A batch of Poisson processes over the weight levels `(low, low + span]`, each positioned at its next point."""

    element: np.ndarray
    low: np.ndarray
    span: np.ndarray
    time: np.ndarray
    state: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(field[indices] for field in self))

    def advanced(self) -> _PoissonProcesses:
        """Advance to the next point. The RNG state's high bits set its time, and the low bits its half or component."""
        state = mix64(self.state + GOLDEN_GAMMA)
        uniform = ((state >> np.uint64(24)) + 0.5) / 2**40
        return self._replace(time=self.time - np.log(uniform) / self.span, state=state)

    def halves(self) -> tuple[_PoissonProcesses, _PoissonProcesses]:
        """Split each process into the half containing the pending point and a sibling that restarts from that time."""
        span = self.span // 2
        offset = span * (self.state & np.uint64(1)).astype(span.dtype)
        selected = self._replace(
            low=self.low + offset, span=span, state=extend_hashes(self.state, 1)
        )
        sibling = self._replace(
            low=self.low + span - offset, span=span, state=extend_hashes(self.state, 2)
        )
        return selected, sibling.advanced()


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of `size` components per bag in a ragged array of distinct hashes. Empty bags get `inf`."""
    bag_ids = row_indices(lengths)
    signatures = np.full((len(lengths), size), np.inf)
    max_times = np.full(len(lengths), np.inf)
    active = _init_processes(elements, weights)
    while len(active.element):
        leaves = active.where(active.span == 1)
        leaf_bags = bag_ids[leaves.element]
        components = (leaves.state & np.uint64(2**24 - 1)).astype(np.int64) * size >> 24
        np.minimum.at(
            signatures.reshape(-1), leaf_bags * np.int64(size) + components, leaves.time
        )
        updated_bags = np.flatnonzero(np.bincount(leaf_bags))
        max_times[updated_bags] = signatures[updated_bags].max(axis=1)

        successors = (
            leaves.where(leaves.time < max_times[leaf_bags]).advanced(),
            *active.where(active.span > 1).halves(),
        )
        active = _PoissonProcesses(*map(np.concatenate, zip(*successors, strict=True)))
        active = active.where(
            (active.low < weights[active.element])
            & (active.time < max_times[bag_ids[active.element]])
        )
    return signatures


def _init_processes(elements: np.ndarray, weights: np.ndarray) -> _PoissonProcesses:
    """Create the top-level processes for level ranges 1, 2, 3-4, 5-8, ..., until each element's weight is covered."""
    range_counts = np.frexp(weights - 1)[1] + 1
    element_idx = row_indices(range_counts)
    range_idx = concat_ranges(0, range_counts)
    low = ((1 << range_idx) >> 1).astype(np.int32)
    state = extend_hashes(elements[element_idx], range_idx)
    return _PoissonProcesses(
        element_idx, low, np.maximum(low, 1), np.zeros(len(element_idx)), state
    ).advanced()
