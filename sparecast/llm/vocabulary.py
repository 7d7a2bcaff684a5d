"""Byte-level vocabulary loading and pre-tokenization."""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from sparecast.errors import ConfigurationError
from sparecast.llm.texts import TokenizedTexts

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Split pattern for the default ranks file: contractions, then runs of letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | os.PathLike | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. Defaults to the multilingual file in $TOKENIZER_DIR."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "Name a rank file, or set TOKENIZER_DIR to the folder of vocabularies"
            )
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ConfigurationError(f"{path} lacks a token for some bytes")
    return ranks


def pretokenize(texts: pa.Array, pattern: str) -> TokenizedTexts:
    """Split texts into pre-tokens matching `pattern`. The distinct pre-tokens are returned as UTF-8 bytes."""
    find_all = regex.compile(pattern).findall
    token_to_code: dict[str, int] = defaultdict(count().__next__)
    codes, lengths = array("i"), []
    for text in texts:
        matches = find_all(text.as_py(), concurrent=False)
        codes.extend(map(token_to_code.__getitem__, matches))
        lengths.append(len(matches))
    return TokenizedTexts(
        pa.array(list(token_to_code), pa.string()).cast(pa.binary()),
        np.asarray(codes),
        np.array(lengths),
    )
