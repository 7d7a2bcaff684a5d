"""Utilities for applying Arrow kernels to a text column in blocks and tokenizing each block into words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from sparecast.llm.arrays import offsets, slices_by_weight


class TokenizedTexts(NamedTuple):
    """A block of texts stored as dictionary-encoded word sequences."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD, as all operators expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_into_blocks(values: pa.Array, block_size: int) -> Iterator[slice]:
    """Group texts or lists into blocks of about `block_size` bytes or elements. Individual values are never split."""
    return slices_by_weight(_value_sizes(values) + 1, block_size)


def _value_sizes(values: pa.Array) -> np.ndarray:
    if not pa.types.is_list(values.type):
        return pc.binary_length(values).to_numpy()
    lengths = values.value_lengths().to_numpy()
    if pa.types.is_primitive(values.type.value_type):
        return lengths
    return np.diff(offsets(_value_sizes(values.flatten()))[offsets(lengths)])


def map_blocks(
    kernel: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    block_size: int,
) -> Column:
    """Apply `kernel` block by block in an Arrow UDF, producing one result per value.

    Task memory scales with `block_size` and the longest value, not the partition size. Arrow's allocator retains freed
    memory that NumPy cannot reuse, so it is released after each block.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in split_into_blocks(batch, block_size):
                yield kernel(batch[block])
                pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(values)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return drop_empty_words(
        TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.value_lengths().to_numpy(),
        )
    )


def drop_empty_words(words: TokenizedTexts) -> TokenizedTexts:
    non_empty = (pc.binary_length(words.distinct).to_numpy() > 0)[words.codes]
    return TokenizedTexts(
        words.distinct,
        words.codes[non_empty],
        np.diff(offsets(non_empty)[offsets(words.lengths)]),
    )


def code_points(strings: pa.Array, separator: str) -> np.ndarray:
    """Return the code points of the concatenated strings, with `separator` before, between and after them."""
    joined = separator.join(["", *strings.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4")
