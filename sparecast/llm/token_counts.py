"""Count the tokens a unigram tokenizer would produce, without materializing them.

A unigram tokenizer segments each pre-token into the pieces with the highest total log-probability. The best
segmentation of a prefix is independent of what follows it, so each task inserts the distinct pre-tokens of about 16 MB
of text into a trie, computes one Viterbi forward score per node, and stores the token counts at the terminal nodes.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparecast.errors import ConfigurationError
from sparecast.llm.arrays import to_struct_array, row_indices
from sparecast.llm.texts import map_blocks, sanitize_text, with_struct_fields
from sparecast.llm.vocabulary import SPLIT_PATTERN, pretokenize

_BLOCK_BYTES = 16 << 20


def zipf_scores(ranks: Mapping[bytes, int]) -> dict[bytes, float]:
    """Convert vocabulary ranks to natural log-probabilities using Zipf's law (probability proportional to 1 / rank)."""
    normalizer = math.fsum(1 / (rank + 1) for rank in ranks.values())
    return {piece: -math.log((rank + 1) * normalizer) for piece, rank in ranks.items()}


def count_tokens(
    docs: DataFrame, scores: Mapping[bytes, float], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `n_pretokens`, `n_tokens` and `log_prob`, the sum of `scores` over the best segmentation of `text`.

    Ties are broken in favour of the longer final piece. Null text is treated as empty and yields zeros. Each row is
    processed independently without truncation, and empty input yields empty output. Other columns are preserved unless
    an output column has the same name.
    """
    if not all(
        math.isfinite(scores.get(bytes([byte]), math.nan)) for byte in range(256)
    ):
        raise ConfigurationError("Every single byte needs a finite score")
    counter = _TokenCounter(dict(scores), pattern)
    schema = "n_pretokens long, n_tokens long, log_prob double"
    return with_struct_fields(
        docs, map_blocks(counter.count, sanitize_text("text"), schema, _BLOCK_BYTES)
    )


class _Trie:
    """An array-backed trie: node depths and byte labels in depth-first order, plus each word's terminal node."""

    def __init__(self, sorted_words: Sequence[bytes]) -> None:
        self.depths = array("i")
        self.labels = bytearray()
        self.terminals = array("i")
        prev_word = b""
        for word in sorted_words:
            prefix_length = 0
            for prev_byte, byte in zip(prev_word, word, strict=False):
                if prev_byte != byte:
                    break
                prefix_length += 1
            self.depths.extend(range(prefix_length + 1, len(word) + 1))
            self.labels += word[prefix_length:]
            self.terminals.append(len(self.labels))
            prev_word = word


class _TokenCounter:
    def __init__(self, scores: dict[bytes, float], pattern: str) -> None:
        self._scores, self._pattern = scores, pattern

    def count(self, texts: pa.Array) -> pa.Array:
        words = pretokenize(texts, self._pattern)
        sort_indices = pc.sort_indices(words.distinct)
        trie = _Trie(words.distinct.take(sort_indices).to_numpy(zero_copy_only=False))
        scores, counts = self._forward(trie)
        terminal_nodes = np.empty(len(sort_indices), np.int32)
        terminal_nodes[sort_indices.to_numpy()] = trie.terminals
        nodes = terminal_nodes[words.codes]
        text_indices = row_indices(words.lengths)
        return to_struct_array(
            n_pretokens=words.lengths,
            n_tokens=np.bincount(text_indices, counts[nodes], len(texts)).astype(
                np.int64
            ),
            log_prob=np.bincount(text_indices, scores[nodes], len(texts)).astype(
                np.float64
            ),
        )

    def _forward(self, trie: _Trie) -> tuple[np.ndarray, np.ndarray]:
        """Compute the score and token count of the best segmentation of each node's prefix. The root is node 0.

        Each node on the current path tracks its partial vocabulary matches. A match holds its remaining transitions,
        plus the score and token count of the best segmentation up to its start position.
        """
        vocab_root, neg_inf = self._pieces, -math.inf
        scores = array("d", [0.0])
        counts = array("i", [0])
        stack = [[(vocab_root, 0.0, 0)]]
        for depth, byte in zip(trie.depths, trie.labels, strict=True):
            del stack[depth:]
            best_score = neg_inf
            best_count = 0
            partial_matches = []
            for transitions, score, count in stack[-1]:
                if byte in transitions:
                    next_transitions, piece_score = transitions[byte]
                    if next_transitions:
                        partial_matches.append((next_transitions, score, count))
                    if score + piece_score > best_score:
                        best_score = score + piece_score
                        best_count = count + 1
            partial_matches.append((vocab_root, best_score, best_count))
            stack.append(partial_matches)
            scores.append(best_score)
            counts.append(best_count)
        return np.asarray(scores), np.asarray(counts)

    @cached_property
    def _pieces(self) -> dict:
        """The vocabulary trie as nested dicts mapping a byte to (next transitions, score of the piece ending there)."""
        root: dict = {}
        for piece in self._scores:
            transitions = root
            for end, byte in enumerate(piece, 1):
                if byte not in transitions:
                    transitions[byte] = {}, self._scores.get(piece[:end], -math.inf)
                transitions = transitions[byte][0]
        return root
