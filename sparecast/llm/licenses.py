"""Scan text for license notices and SPDX identifier tags.

An Aho-Corasick automaton matches all phrases in a single pass over the normalized text, regardless of phrase count.
Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sparecast.llm.license_terms import UNKNOWN, LicenseTerms, evaluate, resolve_license
from sparecast.llm.texts import map_blocks, sanitize_text, with_struct_fields

# Maps each notice phrase to its license family.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "eclipse public license": "epl",
    "mozilla public license": "mpl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "released into the public domain": "public-domain",
}

_SPDX_TAG = "spdx license identifier"
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_TAG_VALUE_PATTERN = re.compile(rb"[ \t:=\"']*([\w.+:() \t-]*)")
_TAG_TOKEN_PATTERN = re.compile(r"[()]|\w(?:[\w.:-]*\w)?\+?")
# Matches the text between two alternative licenses, as in "Apache License, Version 2.0, or the MIT License".
_LICENSE_CHOICE_PATTERN = re.compile(
    r"(?:(?:version|v?\d+) )*or (?:(?:at|your|option|under|the|terms|of|gnu) )*"
)
_BLOCK_BYTES = 4 << 20
_RESULT_SCHEMA = """n_words long, notices array<struct<phrase: string, label: string, word: long>>, labels array<string>,
    expression string, score double"""


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Detect licenses in `text` and add the following columns.

    - `n_words`: the word count.
    - `notices`: every phrase match, with its label and the zero-based index of its first word.
    - `expression`: all license statements joined by AND, or null if there are none. A statement is either the
      expression after an `SPDX-License-Identifier` tag (`unknown` if malformed), or one or more notices separated by
      "or". A notice contained in a longer one does not produce its own statement.
    - `labels`: the sorted license families in the expression.
    - `score`: the restriction score, from 0 to 1. When a license grant is also present, "all rights reserved" is
      treated as copyright boilerplate and excluded from the score.

    Null text is treated as empty, and text with no license statement scores 0. Each row is scanned independently and
    without truncation, and empty input gives empty output. Other columns are preserved unless their names collide
    with an output column.
    """
    scanner = _LicenseScanner(dict(notices))
    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text.as_py()) for text in texts.cast(pa.binary())],
            result_type,
        )

    return with_struct_fields(
        docs,
        map_blocks(scan_block, sanitize_text("text"), _RESULT_SCHEMA, _BLOCK_BYTES),
    )


class _PhraseMatch(NamedTuple):
    """A match in normalized text. The span [start, end) includes the trailing space; `word` is the first word's index."""

    start: int
    end: int
    word: int
    phrase: str


def _normalize_text(text: bytes) -> str:
    """Return the lowercased words, separated and surrounded by single spaces, decoded as one character per byte."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


class _LicenseScanner:
    def __init__(self, notices: dict[str, str]) -> None:
        self._notices = notices

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in [*self._notices, _SPDX_TAG]:
            key = _normalize_text(phrase.encode())
            automaton.add_word(key, (len(key) - 1, phrase))
        automaton.make_automaton()
        return automaton

    def scan(self, text: bytes) -> dict:
        normalized = _normalize_text(text)
        matches = list(self._places(normalized))
        notices = [match for match in matches if match.phrase != _SPDX_TAG]
        tag_word_indices = [
            match.word for match in matches if match.phrase == _SPDX_TAG
        ]
        statements = dict.fromkeys(
            [
                *_parse_spdx_tags(text, tag_word_indices),
                *self._notice_statements(normalized, notices),
            ]
        )
        terms = _combine_terms("AND", list(statements))
        grants = _combine_terms(
            "AND",
            [
                statement
                for statement in statements
                if statement.families != {"reserved"}
            ],
        )
        effective_terms = grants if grants and grants.families != {UNKNOWN} else terms
        return {
            "n_words": normalized.count(" ") - 1,
            "notices": [
                (match.phrase, self._notices[match.phrase], match.word)
                for match in notices
            ],
            "labels": sorted(terms.families) if terms else [],
            "expression": terms and terms.expression,
            "score": effective_terms.restriction if effective_terms else 0.0,
        }

    def _places(self, normalized: str) -> Iterator[_PhraseMatch]:
        """Yield all phrase matches ordered by start offset, then by descending length."""
        matches = [
            (last + 1 - length, -length, phrase)
            for last, (length, phrase) in self._automaton.iter(normalized)
        ]
        prev_start, word_index = 1, 0
        for start, neg_length, phrase in sorted(matches):
            word_index += normalized.count(" ", prev_start, start)
            prev_start = start
            yield _PhraseMatch(start, start - neg_length, word_index, phrase)

    def _notice_statements(
        self, normalized: str, notices: list[_PhraseMatch]
    ) -> Iterator[LicenseTerms]:
        or_groups: list[list[LicenseTerms]] = []
        prev_end = 0
        for match in notices:
            if match.end > prev_end:
                if not (
                    or_groups
                    and _LICENSE_CHOICE_PATTERN.fullmatch(
                        normalized, prev_end, match.start
                    )
                ):
                    or_groups.append([])
                label = self._notices[match.phrase]
                or_groups[-1].append(
                    resolve_license(label)._replace(families=frozenset([label]))
                )
                prev_end = match.end
        return (_combine_terms("OR", group) for group in or_groups)


def _parse_spdx_tags(
    text: bytes, tag_word_indices: list[int]
) -> Iterator[LicenseTerms]:
    """Parse the expression after each SPDX tag. Uses the raw text because normalization strips punctuation."""
    spans = (
        [match.span() for match in _WORD_PATTERN.finditer(text)]
        if tag_word_indices
        else []
    )
    end_offsets = [
        *(spans[word_index][0] for word_index in tag_word_indices[1:]),
        len(text),
    ]
    for word_index, end_offset in zip(tag_word_indices, end_offsets, strict=False):
        value = _TAG_VALUE_PATTERN.match(
            text, spans[word_index + _SPDX_TAG.count(" ")][1], end_offset
        )[1]
        yield evaluate(_TAG_TOKEN_PATTERN.findall(value.decode())) or resolve_license(
            UNKNOWN
        )


def _combine_terms(operator: str, operands: list[LicenseTerms]) -> LicenseTerms | None:
    return evaluate(
        [token for operand in operands for token in (operator, operand)][1:]
    )
