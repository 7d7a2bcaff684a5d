"""Batch text encoding with the `tokenizers` library, using a cache to tokenize each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters, ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from sparecast.errors import ConfigurationError
from sparecast.llm.arrays import offsets, concat_ranges
from sparecast.llm.texts import split_into_blocks

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_MOST_KNOWN_WORDS = 2_000_000
_BYTES_PER_CALL = 4096
_SEPARATOR = "^"
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
# In UTF-8, these letters all take two bytes and share the same lead byte.
_ACCENTED_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100)))).encode()
_PROBE_TEXT = " It 's\tthe  same,\n\nNew York's.. e.g., 1 2\r\n- -\x0be \u0301\x0cend "


class EncodedTexts(NamedTuple):
    """The concatenated token `ids` of several texts, with each text's token count in `sizes`."""

    ids: np.ndarray
    sizes: np.ndarray


def read_tokenizer(path: str | os.PathLike | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the word-level BPE in $TOKENIZER_DIR."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "Name a tokenizer file, or set TOKENIZER_DIR to the folder of vocabularies"
            )
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    return Path(path).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts as token ids, without padding, truncation or added special tokens.

    Some tokenizers split on whitespace and punctuation, discard the whitespace, and mark the last token of each word.
    For these, words are encoded independently and stored in a bounded cache. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._starts = np.zeros(1, np.int64)
        self._separator = self._apart([_SEPARATOR]).ids

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = (
            bool(suffix) and len(self._separator) == 1 and self._cuts_between_words()
        )
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._folds_case, self._for_small_letters = (
                self._ignores_case(),
                self._bare_if_alike(),
            )

    def encode(self, blocks: Sequence[pa.Array]) -> Iterator[EncodedTexts]:
        """Encode several blocks of texts, with a single cache lookup for all their words."""
        if not self._by_word:
            yield from (self._in_calls(texts, self._apart) for texts in blocks)
            return
        split_blocks = [_words(texts) for texts in blocks]
        words = pa.concat_arrays(
            [word_lists.flatten() for word_lists in split_blocks]
        ).dictionary_encode()
        normalized = (
            _lowercase_alphabetic_words(words.dictionary)
            if self._folds_case
            else words.dictionary
        ).dictionary_encode()
        cache_idx = self._numbers(normalized.dictionary).take(
            normalized.indices.to_numpy()
        )
        starts = self._starts[cache_idx]
        sizes = self._starts[cache_idx + 1] - self._starts[cache_idx]
        remaining = words.indices.to_numpy()
        for bounds in (
            offsets(word_lists.value_lengths().to_numpy())
            for word_lists in split_blocks
        ):
            codes, remaining = np.split(remaining, bounds[-1:])
            counts = sizes.take(codes)
            yield EncodedTexts(
                self._ids.take(concat_ranges(starts.take(codes), counts)),
                np.diff(offsets(counts)[bounds]),
            )

    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _cuts_between_words(self) -> bool:
        texts = [
            _PROBE_TEXT,
            *(letter.join(["", *_PUNCTUATION, ""]) for letter in "aZéÑ"),
            *self._added_tokens(),
        ]
        return np.array_equal(
            self._apart(texts).ids,
            self._apart(_words(pa.array(texts)).flatten().to_pylist()).ids,
        )

    def _ignores_case(self) -> bool:
        samples = [ascii_uppercase, *ascii_uppercase, *_PROBE_TEXT.split()]
        ids_match = np.array_equal(
            self._apart(samples).ids,
            self._apart([word.lower() for word in samples]).ids,
        )
        return ids_match and not any(token.isalpha() for token in self._added_tokens())

    def _bare_if_alike(self) -> Tokenizer:
        """Return a tokenizer that skips preprocessing if it encodes a-z words identically, else the full tokenizer."""
        minimal_tokenizer = Tokenizer(self._tokenizer.model)
        text = " ".join([ascii_lowercase * 20, *ascii_lowercase])
        minimal_tokenizer.pre_tokenizer = WhitespaceSplit()
        ids_match = np.array_equal(
            self._apart([text]).ids, self._apart([text], minimal_tokenizer).ids
        )
        return (
            minimal_tokenizer
            if ids_match and not any(token.isalpha() for token in self._added_tokens())
            else self._tokenizer
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words first."""
        if len(self._words) > _MOST_KNOWN_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            n_retained = _MOST_KNOWN_WORDS // 2
            self._words, self._starts = (
                self._words[:n_retained],
                self._starts[: n_retained + 1],
            )
            self._ids = self._ids[: self._starts[-1]]
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)

        is_new = cache_idx < 0
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        is_ascii_lower = pc.and_(
            pc.ascii_is_alpha(words), pc.ascii_is_lower(words)
        ).to_numpy(zero_copy_only=False)
        for mask, encode in [
            (
                is_new & is_ascii_lower,
                partial(self._by_word_ends, tokenizer=self._for_small_letters),
            ),
            (is_new & is_alpha & ~is_ascii_lower, self._by_word_ends),
            (is_new & ~is_alpha, self._by_separators),
        ]:
            new_words = words.filter(mask)
            ids, sizes = self._in_calls(new_words, encode)
            cache_idx[mask] = len(self._words) + np.arange(len(new_words))
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), np.append(self._ids, ids)
            self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(sizes))
        return cache_idx

    def _in_calls(
        self, texts: pa.Array, encode: Callable[[list[str]], EncodedTexts]
    ) -> EncodedTexts:
        batches = (
            texts[block].to_numpy(zero_copy_only=False).tolist()
            for block in split_into_blocks(texts, _BYTES_PER_CALL)
        )
        return EncodedTexts(
            *map(
                np.concatenate, zip(self._apart([]), *map(encode, batches), strict=True)
            )
        )

    def _by_word_ends(
        self, words: list[str], tokenizer: Tokenizer | None = None
    ) -> EncodedTexts:
        """Encode alphabetic words as one text for speed, splitting at end-of-word tokens (nearly always one per word)."""
        ids = self._apart([" ".join(words)], tokenizer).ids
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            EncodedTexts(ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._by_separators(words)
        )

    def _by_separators(self, words: list[str]) -> EncodedTexts:
        """Encode arbitrary words as one separator-delimited text, or individually if any word contains the separator."""
        ids = self._apart([f" {_SEPARATOR} ".join([*words, ""])]).ids
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(words):
            return self._apart(words)
        return EncodedTexts(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)

    def _apart(
        self, texts: list[str], tokenizer: Tokenizer | None = None
    ) -> EncodedTexts:
        encodings = (tokenizer or self._tokenizer).encode_batch_fast(
            texts, add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        return EncodedTexts(
            np.fromiter(chain.from_iterable(id_lists), np.uint32),
            np.fromiter(map(len, id_lists), np.int64),
        )


def _lowercase_alphabetic_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z in alphabetic words only. Elsewhere, case can affect special tokens or accent composition."""
    return pc.if_else(pc.utf8_is_alpha(words), pc.ascii_lower(words), words)


def _words(texts: pa.Array) -> pa.ListArray:
    """Split on ASCII whitespace and before any `_PUNCTUATION` character that follows a Latin-1 letter."""
    texts = texts.cast(pa.string())
    bounds = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    punct_idx = (
        np.flatnonzero(
            (data[1:] >= ord(min(_PUNCTUATION))) & (data[1:] <= ord(max(_PUNCTUATION)))
        )
        + 1
    )
    punct_idx = punct_idx[_is_in_byte_set(data[punct_idx], _PUNCTUATION.encode())]
    prev_bytes = data[punct_idx - 1]
    lead_bytes = data.take(punct_idx - 2, mode="clip")
    is_accented = (lead_bytes == _ACCENTED_LETTERS[0]) & _is_in_byte_set(
        prev_bytes, _ACCENTED_LETTERS[1::2]
    )
    split_points = punct_idx[
        _is_in_byte_set(prev_bytes, ascii_letters.encode()) | is_accented
    ]
    buffers = (bounds + split_points.searchsorted(bounds)).astype(np.int32), np.insert(
        data, split_points, ord(" ")
    )
    spaced_texts = pa.Array.from_buffers(
        pa.string(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
    return pc.ascii_split_whitespace(spaced_texts)


def _is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.bincount(list(byte_set), minlength=256).astype(bool).take(data)
