"""Byte-level BPE encoding and decoding, with token ids that match tiktoken for ordinary text.

Each task processes text in batches of about 16 MB: it deduplicates the pre-tokens, applies the merges once to each,
and assembles every text's ids from the results. There is no shuffle, so neither a frequent word nor a large source
can cause data skew.

Null text is treated as empty, and rows are processed independently. Other columns pass through, unless an output
column of the same name overwrites them.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from sparecast.llm.arrays import to_list_array, to_struct_array, offsets
from sparecast.llm.merge_replay import MergeTable, replay_merges
from sparecast.llm.texts import map_blocks, sanitize_text, with_struct_fields
from sparecast.llm.vocabulary import SPLIT_PATTERN, pretokenize

_BLOCK_BYTES = 16 << 20
_BLOCK_IDS = 4 << 20


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add an `ids` column with the token ids of `text`. Special token strings are encoded as ordinary text.

    Null or empty text yields an empty array, and long text is never truncated. Rows are processed independently, and
    empty input yields empty output. Other columns pass through, but an existing `ids` column is overwritten.
    """
    table = MergeTable(ranks)
    ids = map_blocks(
        lambda texts: _encode(texts, table, pattern),
        sanitize_text("text"),
        "array<int>",
        _BLOCK_BYTES,
    )
    return docs.withColumn("ids", ids)


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `ids` into a binary `decoded` column: empty for a null array, and null if any id is null or unknown."""
    table = MergeTable(ranks)
    ids = coalesce("ids", array())
    return encoded.withColumn(
        "decoded",
        map_blocks(
            lambda id_lists: _decode(id_lists, table), ids, "binary", _BLOCK_IDS
        ),
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    table = MergeTable(ranks)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, table, pattern)
        return to_struct_array(ids=ids, decoded=_decode(ids, table))

    schema = "ids array<int>, decoded binary"
    return with_struct_fields(
        docs, map_blocks(encode_and_decode, sanitize_text("text"), schema, _BLOCK_BYTES)
    )


def _encode(texts: pa.Array, table: MergeTable, pattern: str) -> pa.Array:
    pretokens = pretokenize(texts, pattern)
    id_lists = replay_merges(pretokens.distinct, table).take(pretokens.codes)
    return to_list_array(
        id_lists.flatten(),
        np.diff(id_lists.offsets.to_numpy()[offsets(pretokens.lengths)]),
    )


def _decode(id_lists: pa.Array, table: MergeTable) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = table.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(table.tokens)))
    )
    return pc.binary_join(
        to_list_array(token_bytes, id_lists.value_lengths().to_numpy()), b""
    )
