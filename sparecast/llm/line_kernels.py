"""NumPy kernels for MinHash and Jaccard similarity, the expensive steps of line deduplication. Lines are UTF-16 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array

from sparecast.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    extend_hashes,
    mix64,
    offsets,
    concat_ranges,
)
from sparecast.llm.texts import map_blocks

# Small enough to keep a block's hashes in the CPU cache across all permutations.
_BLOCK_BYTES = 1 << 18
# A low surrogate is safe as padding because it can never follow a complete character in a line.
_PADDING = b"\x00\xdc"


def band_keys(content: Column, chars: int, n_bands: int, rows_per_band: int) -> Column:
    """Compute the LSH band keys of a line's MinHash signature. Each permutation multiplies the hashes by an odd number."""
    multipliers = (
        mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )

    def compute_band_keys(lines: pa.Array) -> pa.Array:
        hashes, counts = _shingle_hashes(lines, chars, np.uint32)
        hashes ^= hashes >> 15
        starts = offsets(counts)[:-1]
        permuted = np.empty_like(hashes)
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        keys = np.arange(n_bands, dtype=np.uint64)
        for band_row in np.split(np.column_stack(minhashes), rows_per_band, axis=1):
            keys = extend_hashes(keys, band_row)
        return to_list_array(
            keys.reshape(-1).view(np.int64), np.full(len(lines), n_bands)
        )

    return map_blocks(compute_band_keys, content, "array<long>", _BLOCK_BYTES)


def jaccard(one: Column, other: Column, chars: int) -> Column:
    """Compute the Jaccard similarity of two lines' shingle sets."""

    def compute_similarity(pairs: pa.Array) -> pa.Array:
        hashes, counts = _shingle_hashes(pairs.flatten(), chars, np.uint64)
        # Tag each hash's lowest bit with its side of the pair. After sorting, a shared shingle appears as two
        # adjacent values that differ only in that bit.
        tagged_hashes = hashes << np.uint64(1) | np.repeat(
            np.arange(len(counts), dtype=np.uint64) % 2, counts
        )
        starts = offsets(counts)[:-1:2]
        for pair_hashes in np.split(tagged_hashes, starts[1:]):
            pair_hashes.sort()
        adjacent_xor = tagged_hashes ^ np.roll(tagged_hashes, 1)
        adjacent_xor[starts] = 2
        return pa.array(
            np.add.reduceat(adjacent_xor == 1, starts)
            / np.add.reduceat(adjacent_xor > 1, starts)
        )

    return map_blocks(compute_similarity, array(one, other), "double", _BLOCK_BYTES)


def _shingle_hashes(
    lines: pa.Array, chars: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per line. Short lines are padded to one full shingle."""
    contents = lines.to_numpy(zero_copy_only=False)
    padding = _PADDING * (chars - 1)
    code_units = np.frombuffer(padding.join([*contents, b""]), "<u2").astype(dtype)
    hashes = np.zeros(len(code_units) - chars + 1, dtype)
    for offset in range(chars):
        hashes += code_units[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA.astype(dtype)
    lengths = np.fromiter(map(len, contents), np.int64) // 2
    counts = np.maximum(lengths - chars + 1, 1)
    return hashes[concat_ranges(offsets(lengths + chars - 1)[:-1], counts)], counts
