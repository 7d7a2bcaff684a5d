"""Approximate multi-pattern string matching with a q-gram filter.

By the q-gram lemma, if a passage of m characters occurs with at most k edits, then m + 1 - q * (k + 1) of its q-grams
occur unchanged, on at most k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991). The filter counts shared q-grams per
item in overlapping diagonal bands, and verifies only the passages that reach this threshold, using banded alignment.
There are no false negatives within the edit budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sparecast.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    offsets,
    concat_ranges,
    row_indices,
    run_starts,
    slices_by_weight,
)
from sparecast.llm.texts import code_points

_SPACE, _BETWEEN_TEXTS = ord(" "), 0
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFILTER_BITS = 22
_HITS_AT_ONCE = 1 << 20
_ALIGNMENTS_AT_ONCE = 1 << 12
# A band key packs the band number (offset to be positive) into this many low bits, and the item index above them.
_BAND_BITS = 34


@dataclass(frozen=True)
class MatchSettings:
    """Leak detection settings. A leak is a match of an item's passage with at most `error_rate` edits per character.

    Matching is case-insensitive, and each run of non-alphanumeric characters collapses to one space. An item's passages
    are its sliding windows of `passage_chars`; a shorter item is a single passage. The edit budget is capped so that at
    least one q-gram stays unchanged. An item below `min_chars` is flagged as *short* and must match exactly.
    """

    passage_chars: int = 60
    error_rate: float = 0.08
    q: int = 9
    min_chars: int = 24


class _NormalizedTexts(NamedTuple):
    """Concatenated normalized texts, with each character's offset in its original text."""

    chars: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class QGramIndex:
    """An inverted q-gram index for matching passages from a set of items."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, settings: MatchSettings
    ) -> None:
        self._item_ids, self._q = item_ids, settings.q
        self._band = max(int(settings.passage_chars * settings.error_rate), 1)
        self._is_alphanumeric = np.strings.isalnum(
            np.arange(0x110000, dtype=np.uint32).view("U1")
        )
        self._chars, _, starts, lengths = self._fold(texts)
        self._is_short = lengths < max(settings.min_chars, settings.q)
        self._short_items = ahocorasick.Automaton()
        for item in np.flatnonzero(self._is_short & (lengths > 0)).tolist():
            key = _decode_code_points(
                self._chars[starts[item] : starts[item] + lengths[item]]
            )
            self._short_items.add_word(
                key, (*self._short_items.get(key, (len(key),)), item)
            )
        self._short_items.make_automaton()

        lengths = np.where(self._is_short, 0, lengths)
        self._starts, self._lengths = starts, lengths
        self._reach = settings.passage_chars + 4 * self._band
        self._widths = np.minimum(lengths, settings.passage_chars)
        self._budgets = np.minimum(
            (self._widths * settings.error_rate).astype(int),
            self._widths // settings.q - 1,
        )
        self._needed = self._widths + 1 - settings.q * (self._budgets + 1)

        counts = np.maximum(lengths - settings.q + 1, 0)
        grams = self._gram_hashes(self._chars)[concat_ranges(starts, counts)]
        order = np.argsort(grams, kind="stable")
        self._gram_items = row_indices(counts)[order]
        self._gram_places = concat_ranges(0, counts)[order].astype(np.int32)
        posting_starts = run_starts(grams[order])
        self._grams = pd.Index(grams[order][posting_starts])
        self._postings = np.append(posting_starts, len(order)).astype(np.int32)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[grams >> 32 - _PREFILTER_BITS] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        """For each text, return a struct per matched item with its minimum edit distance and overall match span."""
        normalized = self._fold(texts)
        matches = [self._short_matches(normalized)]
        matches += [
            self._align(normalized.chars, *candidates)
            for candidates in self._likely_passages(normalized)
        ]
        return self._summarize(normalized, *np.concatenate(matches, axis=1))

    def _fold(self, texts: pa.Array) -> _NormalizedTexts:
        """Normalize and concatenate texts, with gaps wider than any edit budget so that no match spans two texts."""
        gap = self._band + 1
        chars = code_points(pc.utf8_lower(texts), " " * gap)
        raw_lengths = pc.utf8_length(texts).to_numpy()
        gap_starts = offsets(raw_lengths + gap)
        is_alnum = self._is_alphanumeric[chars]
        chars = np.where(is_alnum, chars, np.uint32(_SPACE))
        gaps = concat_ranges(gap_starts, np.full(len(gap_starts), gap))
        keep_mask = is_alnum | np.roll(is_alnum, 1)
        chars[gaps], keep_mask[gaps] = _BETWEEN_TEXTS, True
        positions = np.flatnonzero(keep_mask)
        chars = chars[positions]
        bounds = positions.searchsorted(gap_starts)
        lengths = np.diff(bounds) - gap - (chars[bounds[1:] - 1] == _SPACE)
        positions[gap:] -= np.repeat(gap_starts[:-1] + gap, np.diff(bounds))
        return _NormalizedTexts(chars, positions, bounds[:-1] + gap, lengths)

    def _gram_hashes(self, chars: np.ndarray) -> np.ndarray:
        """Hash every q-gram. Collisions only add false positives, which the alignment rejects."""
        hashes = np.zeros(max(len(chars) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= _GRAM_MULTIPLIER
        return hashes

    def _short_matches(self, normalized: _NormalizedTexts) -> np.ndarray:
        """Return the first exact match of each short item in each text, in the same format as `_align`."""
        matches = []
        for start, length in (
            zip(normalized.starts, normalized.lengths, strict=True)
            if self._short_items
            else ()
        ):
            ends: dict[tuple, int] = {}
            for last, entry in self._short_items.iter(
                _decode_code_points(normalized.chars[start : start + length])
            ):
                ends.setdefault(entry, start + last + 1)
            matches += [
                (item, 0, end - size, end)
                for (size, *items), end in ends.items()
                for item in items
            ]
        return np.array(matches, np.int64).reshape(-1, 4).T

    def _likely_passages(
        self, normalized: _NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (item, offset, first diagonal) batches of passages with enough q-gram hits in two adjacent bands."""
        hashes = self._gram_hashes(normalized.chars)
        positions = np.flatnonzero(self._sieve[hashes >> 32 - _PREFILTER_BITS])
        grams = self._grams.get_indexer(hashes[positions])
        positions = positions[grams >= 0]
        grams = grams[grams >= 0]
        hit_counts = self._postings[grams + 1] - self._postings[grams]
        if hit_counts.sum() > _HITS_AT_ONCE:
            keep_mask = self._outside_repeats(normalized, positions)
            positions = positions[keep_mask]
            grams = grams[keep_mask]
            hit_counts = hit_counts[keep_mask]

        # Chunks overlap by more than a passage, so every match is fully contained in one of them.
        for chunk in slices_by_weight(hit_counts, _HITS_AT_ONCE):
            chunk = slice(
                chunk.start,
                positions.searchsorted(positions[chunk.stop - 1] + self._reach),
            )
            postings = concat_ranges(self._postings[grams[chunk]], hit_counts[chunk])
            gram_offsets = self._gram_places[postings]
            bands = (
                np.repeat(positions[chunk], hit_counts[chunk]) - gram_offsets
            ) // self._band
            keys = (
                (self._gram_items[postings].astype(np.int64) << _BAND_BITS)
                + bands
                + (1 << _BAND_BITS - 1)
            )
            keys, starts, counts = self._dense_stretches(keys, gram_offsets)
            for batch in slices_by_weight(counts, _ALIGNMENTS_AT_ONCE):
                items, bands = np.divmod(
                    np.repeat(keys[batch], counts[batch]), 1 << _BAND_BITS
                )
                yield items, concat_ranges(starts[batch], counts[batch]), (
                    bands - (1 << _BAND_BITS - 1)
                ) * self._band

    def _outside_repeats(
        self, normalized: _NormalizedTexts, positions: np.ndarray
    ) -> np.ndarray:
        """Return a mask of hits to keep. If a hit's context repeats in a text, its first and last copies suffice."""
        context_hashes = normalized.starts.searchsorted(positions, side="right").astype(
            np.uint64
        )
        for offset in range(-self._reach, self._reach + 1):
            context_hashes = context_hashes * GOLDEN_GAMMA + normalized.chars.take(
                positions + offset, mode="clip"
            )
        contexts = pd.Index(context_hashes)
        anchors = positions[
            ~(contexts.duplicated("first") & contexts.duplicated("last"))
        ]
        return anchors.searchsorted(positions - self._reach) < anchors.searchsorted(
            positions + self._reach, side="right"
        )

    def _dense_stretches(
        self, keys: np.ndarray, gram_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return runs of passages that meet the hit threshold, as (band key, first passage offset, passage count)."""
        bands, hit_counts = np.unique(keys, return_counts=True)
        hit_counts[:-1] += np.where(np.diff(bands) == 1, hit_counts[1:], 0)
        dense_bands = pd.Index(bands[hit_counts >= self._needed[bands >> _BAND_BITS]])
        # Each hit counts towards its own band and the previous one.
        keys = np.concatenate([keys, keys - 1])
        gram_offsets = np.tile(gram_offsets, 2)
        dense_hits = np.flatnonzero(dense_bands.get_indexer(keys) >= 0)
        order = dense_hits[np.lexsort((gram_offsets[dense_hits], keys[dense_hits]))]
        keys = keys[order]
        gram_offsets = gram_offsets[order]

        # For each hit, find the passages that have it as their first hit and cover enough hits to meet the threshold.
        items = keys >> _BAND_BITS
        last_hit = np.arange(len(keys)) + self._needed[items] - 1
        has_enough_hits = (last_hit < len(keys)) & (
            keys.take(last_hit, mode="clip") == keys
        )
        min_starts = np.roll(gram_offsets, 1) + 1
        min_starts[run_starts(keys)] = 0
        starts = np.maximum(
            gram_offsets.take(last_hit, mode="clip") + self._q - self._widths[items],
            min_starts,
        )
        counts = (
            np.minimum(gram_offsets, self._lengths[items] - self._widths[items])
            - starts
            + 1
        )
        is_valid = has_enough_hits & (counts > 0)
        return keys[is_valid], starts[is_valid], counts[is_valid]

    def _align(
        self,
        chars: np.ndarray,
        item: np.ndarray,
        place: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Verify candidate passages with banded alignment and return the item, edits, start and end of each match.

        The alignment covers a candidate's two bands plus one on either side. Each dynamic programming cell stores
        its edit distance times the number of cells, plus the index of the cell where its alignment started.
        """
        cells = np.arange(4 * self._band + 1, dtype=np.int32)
        n_cells = len(cells)
        origin = diagonal + place - self._band
        widths = self._widths[item]
        text = chars.take(
            origin[:, None] + np.arange(widths.max() + n_cells), mode="clip"
        )
        passage = self._chars.take(
            (self._starts[item] + place)[:, None] + np.arange(widths.max()), mode="clip"
        )
        row = np.tile(cells, (len(item), 1))
        last_row = np.empty_like(row)
        for step in range(widths.max()):
            deletion_costs = row[:, 1:] + n_cells
            row = row + (
                text[:, step : step + n_cells] != passage[:, step, None]
            ) * np.int32(n_cells)
            np.minimum(row[:, :-1], deletion_costs, out=row[:, :-1])
            row = np.minimum.accumulate(row - cells * n_cells, axis=1) + cells * n_cells
            last_row[widths == step + 1] = row[widths == step + 1]
        edits, first_cell = np.divmod(last_row.min(axis=1), n_cells)
        results = np.array(
            [
                item,
                edits,
                origin + first_cell,
                origin + widths + last_row.argmin(axis=1),
            ]
        )
        return results[:, edits <= self._budgets[item]]

    def _summarize(
        self,
        normalized: _NormalizedTexts,
        item: np.ndarray,
        edits: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> pa.Array:
        text_idx = normalized.starts.searchsorted((start + end) // 2, side="right") - 1
        first = normalized.starts[text_idx]
        last = (normalized.starts + normalized.lengths)[text_idx] - 1
        start = normalized.origins[np.maximum(start, first)]
        end = normalized.origins[np.minimum(end - 1, last)] + 1
        order = np.lexsort((item, text_idx))
        group_starts = run_starts((text_idx * len(self._item_ids) + item)[order])
        leaks = to_struct_array(
            item_id=self._item_ids.take(item[order][group_starts]),
            edits=np.minimum.reduceat(edits[order], group_starts),
            start=np.minimum.reduceat(start[order], group_starts),
            end=np.maximum.reduceat(end[order], group_starts),
            short=self._is_short[item[order][group_starts]],
        )
        return to_list_array(
            leaks,
            np.bincount(
                text_idx[order][group_starts], minlength=len(normalized.starts)
            ),
        )


def _decode_code_points(chars: np.ndarray) -> str:
    return chars.astype("<u4").tobytes().decode("utf-32-le")
