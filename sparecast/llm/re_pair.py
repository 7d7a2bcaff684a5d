"""Re-Pair grammar compression (Larsson and Moffat, 1999) of token ids, with random-access decoding.

The most frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces all pairs whose
frequency is close to the maximum, so a shard needs only a few passes instead of one per rule. Where two pairs overlap,
the more frequent one takes precedence.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

from sparecast.llm.arrays import GOLDEN_GAMMA, offsets, concat_ranges, run_starts

# Header fields: magic bytes with version, bytes per symbol, and the counts of terminals, rules and sequence symbols.
_HEADER_FORMAT = "<8s4Q"
_MAGIC = b"REPAIR\x00\x01"

_SYMBOLS_PER_INDEX_ENTRY = 1024
# Use 16-bit symbols if that leaves at least a quarter of the symbol space for rules.
_MAX_NARROW_TERMINALS = 3 << 14
# Storing a rule costs as much as four symbols, so replacing a less frequent pair saves no space.
_MIN_PAIR_FREQUENCY = 4
_FREQUENCY_SPREAD = 16
_MIN_GAIN = 1 / 40


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbols below `len(terminals)` map to token ids; the rest expand to their rule's two symbols.

    `lengths` holds each symbol's expanded length in ids. `marks` is a sparse index holding the decoded offset of every
    1,024th symbol of `sequence`, followed by the total decoded length.
    """

    marks: np.ndarray
    terminals: np.ndarray
    lengths: np.ndarray
    rules: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the header, followed by each field in order as little-endian unsigned integers."""
        sizes = (
            self.sequence.itemsize,
            len(self.terminals),
            len(self.rules),
            len(self.sequence),
        )
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, _MAGIC, *sizes),
                *(field.tobytes() for field in self),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> Grammar:
        """Deserialize a grammar as a zero-copy view of `data`."""
        magic, width, n_terminals, n_rules, n_symbols = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        n_marks = -(-n_symbols // _SYMBOLS_PER_INDEX_ENTRY) + 1
        layout = [
            (8, n_marks),
            (4, n_terminals),
            (4, n_terminals + n_rules),
            (width, 2 * n_rules),
            (width, n_symbols),
        ]
        starts = offsets([size * count for size, count in layout]) + struct.calcsize(
            _HEADER_FORMAT
        )
        if magic != _MAGIC or starts[-1] != len(data):
            raise ValueError("These bytes are no complete grammar of token ids")
        grammar = cls(
            *(
                np.frombuffer(data, f"<u{size}", count, start)
                for (size, count), start in zip(layout, starts)
            )
        )
        return grammar._replace(rules=grammar.rules.reshape(-1, 2))

    def decode(self) -> np.ndarray:
        """Decode all token ids, expanding each symbol once and copying the result to every occurrence."""
        expansions = self._expanded(
            np.arange(len(self.lengths)), 0, int(self.lengths.sum())
        )
        lengths = self.lengths.astype(np.int64)
        return expansions.take(
            concat_ranges(
                offsets(lengths).take(self.sequence), lengths.take(self.sequence)
            )
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)`, clamped to the valid range. The cost scales with the output size."""
        start = max(start, 0)
        stop = min(stop, int(self.marks[-1]))
        if start >= stop:
            return self.terminals[:0]
        first, last = (
            self.marks.searchsorted(
                np.array([start, stop - 1], np.uint64), side="right"
            )
            - 1
        )
        symbols = self.sequence[
            first * _SYMBOLS_PER_INDEX_ENTRY : (last + 1) * _SYMBOLS_PER_INDEX_ENTRY
        ]
        return self._expanded(
            symbols.astype(np.int64), start - int(self.marks[first]), stop - start
        )

    def _expanded(self, symbols: np.ndarray, offset: int, count: int) -> np.ndarray:
        """Expand `symbols` level by level to get `count` ids from `offset`, pruning symbols outside that range."""
        while count:
            starts = offsets(self.lengths[symbols])
            first, last = (
                starts.searchsorted([offset, offset + count - 1], side="right") - 1
            )
            symbols = symbols[first : last + 1]
            offset = offset - starts[first]
            nonterminal_idx = np.flatnonzero(symbols >= len(self.terminals))
            if not len(nonterminal_idx):
                break
            children = self.rules[symbols[nonterminal_idx] - len(self.terminals)]
            positions = nonterminal_idx + np.arange(len(nonterminal_idx))
            symbols = np.insert(symbols, nonterminal_idx, children[:, 0])
            symbols[positions + 1] = children[:, 1]
        return self.terminals[symbols]


def compress(ids: np.ndarray) -> Grammar:
    """Replace pairs until none is frequent enough, the symbol space runs out, or the rarest pairs save too little."""
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype("<u4")
    symbol_dtype = np.dtype("<u2" if len(terminals) <= _MAX_NARROW_TERMINALS else "<u4")
    sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(ids)
    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(len(terminals), "<u4")

    while len(sequence) > _MIN_PAIR_FREQUENCY and (
        n_free_symbols := np.iinfo(symbol_dtype).max - len(lengths)
    ):
        pairs = _pairs(sequence)
        selected_pairs, includes_rarest = _select_frequent_pairs(pairs, n_free_symbols)
        positions, ranks = _without_overlaps(*_find_occurrences(pairs, selected_pairs))
        # Skip pairs with fewer than two occurrences left after resolving overlaps.
        is_repeated = np.bincount(ranks, minlength=len(selected_pairs)) > 1
        positions = positions[is_repeated[ranks]]
        ranks = ranks[is_repeated[ranks]]
        new_rules = selected_pairs[is_repeated].view(symbol_dtype).reshape(-1, 2)
        sequence[positions] = (len(lengths) - 1 + np.cumsum(is_repeated)).astype(
            symbol_dtype
        )[ranks]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        rules = np.concatenate([rules, new_rules])
        lengths = np.append(lengths, lengths[new_rules].sum(axis=1, dtype="<u4"))
        if len(positions) <= len(sequence) * _MIN_GAIN * includes_rarest:
            break

    block_lengths = np.add.reduceat(
        lengths.take(sequence), np.arange(0, len(sequence), _SYMBOLS_PER_INDEX_ENTRY)
    )
    return Grammar(
        offsets(block_lengths).astype("<u8"), terminals, lengths, rules, sequence
    )


def _pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer of twice the width."""
    width = sequence.itemsize
    return np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=width
    ).copy()


def _select_frequent_pairs(
    pairs: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, bool]:
    """Return the pairs to replace in this pass, most frequent first, and whether no rarer pair can become a rule."""
    sorted_pairs = np.sort(pairs)
    lag = _MIN_PAIR_FREQUENCY - 1
    repeats = sorted_pairs[lag:].compress(sorted_pairs[lag:] == sorted_pairs[:-lag])
    starts = run_starts(repeats)
    counts = np.diff(starts, append=len(repeats)) + lag
    candidates = np.flatnonzero(counts * _FREQUENCY_SPREAD >= counts.max(initial=0))
    order = candidates[np.argsort(-counts[candidates], kind="stable")[:max_pairs]]
    return (
        repeats[starts[order]],
        len(candidates) == len(counts) or len(candidates) >= max_pairs,
    )


def _find_occurrences(
    pairs: np.ndarray, selected_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and rank of each selected pair's occurrences. A hash collision defers the rarer pair."""
    if not len(selected_pairs):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pair_bits = 8 * pairs.itemsize
    table_bits = len(selected_pairs).bit_length() + 4
    multiplier = pairs.dtype.type(int(GOLDEN_GAMMA) >> (64 - pair_bits))

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * multiplier >> (pair_bits - table_bits)

    occupied_slots, ranks = np.unique(hash_to_slots(selected_pairs), return_index=True)
    table = np.zeros(1 << table_bits, np.int32)
    table[occupied_slots] = ranks
    probe_slots = hash_to_slots(pairs)
    positions = np.flatnonzero(selected_pairs.take(table).take(probe_slots) == pairs)
    return positions, table.take(probe_slots.take(positions))


def _without_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve overlaps by preferring the more frequent pair. In a run of one symbol, keep every second occurrence."""
    overlaps_next = np.diff(positions) == 1
    run_idx = np.flatnonzero(overlaps_next & (ranks[1:] == ranks[:-1]))
    starts = run_starts(run_idx - np.arange(len(run_idx)))
    pending = np.ones(len(positions), bool)
    pending[run_idx + 1] = concat_ranges(0, np.diff(starts, append=len(run_idx))) % 2

    keep_mask = np.zeros(len(positions), bool)
    left_has_priority = ranks[:-1] < ranks[1:]
    # The second iteration accepts occurrences whose only conflict was rejected. The next pass can pick up the rest.
    for _ in range(2):
        conflicts = overlaps_next & pending[:-1] & pending[1:]
        accepted = pending.copy()
        accepted[1:] &= ~(conflicts & left_has_priority)
        accepted[:-1] &= ~(conflicts & ~left_has_priority)
        keep_mask |= accepted
        pending &= ~accepted
        pending[1:] &= ~(overlaps_next & accepted[:-1])
        pending[:-1] &= ~(overlaps_next & accepted[1:])
    return positions.compress(keep_mask), ranks.compress(keep_mask)
