"""A linear-chain conditional random field (CRF) that labels every word of a text with its language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sparecast.llm.arrays import (
    to_list_array,
    to_struct_array,
    extend_hashes,
    offsets,
    concat_ranges,
    row_indices,
    run_starts,
)
from sparecast.llm.crf import forward_backward, potentials
from sparecast.llm.texts import (
    TokenizedTexts,
    code_points,
    split_words,
    drop_empty_words,
)

UNDETERMINED = "und"

_HASHED_FEATURES = 1 << 17
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS = 12
_RUNS_PER_CHAIN = 3
_CHAINS_PER_BATCH = 96
_LEARNING_RATE = 0.2


def extract_alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on whitespace, lowercase, strip non-letter characters and drop empty tokens."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"\PL+", ""
    ).dictionary_encode()
    return drop_empty_words(
        TokenizedTexts(
            normalized.dictionary,
            normalized.indices.to_numpy()[words.codes],
            words.lengths,
        )
    )


@dataclass
class LanguageTagger:
    """CRF language tagger. The feature vector holds hashed affixes and character n-grams, followed by lexicon words."""

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: pa.Array, epochs: int, seed: int
    ) -> LanguageTagger:
        """Train a tagger by maximizing the conditional likelihood with AdaGrad.

        Labels are per text, so code-switched examples are synthesized by concatenating word spans from several texts.
        """
        words = extract_alphabetic_words(texts)
        text_labels, languages = pd.factorize(
            labels.to_numpy(zero_copy_only=False), sort=True
        )
        is_frequent = (
            np.bincount(words.codes, minlength=len(words.distinct))
            >= _LEXICON_MIN_COUNT
        )
        lexicon = words.distinct.filter(pa.array(is_frequent))
        weights = np.zeros(
            (len(languages), _HASHED_FEATURES + len(lexicon) + 1), np.float32
        )
        tagger = cls(languages.tolist(), lexicon, weights, 2 * np.eye(len(languages)))
        accumulators = np.ones_like(tagger.weights), np.ones_like(tagger.transitions)
        word_labels = np.repeat(text_labels, words.lengths)
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for positions, lengths in _generate_training_batches(words.lengths, rng):
                codes, unique_codes = pd.factorize(words.codes[positions])
                tagger._learn(
                    TokenizedTexts(words.distinct.take(unique_codes), codes, lengths),
                    word_labels[positions],
                    *accumulators,
                )
        return tagger

    def tag(self, texts: pa.Array) -> pa.Array:
        """Predict each text's dominant language, the expected fraction of words in it, and the language spans."""
        words = extract_alphabetic_words(texts)
        label_names = pa.array([*self.languages, UNDETERMINED])
        if not self.languages:
            words = TokenizedTexts(
                words.distinct, words.codes[:0], np.zeros_like(words.lengths)
            )
        posteriors = np.zeros((0, 1))
        if len(words.codes):
            posteriors, _ = self._posteriors(words, self._features(words.distinct))
        text_indices = row_indices(words.lengths)
        expected_counts = np.array(
            [np.bincount(text_indices, column, len(texts)) for column in posteriors.T]
        )
        labels = posteriors.argmax(axis=1)
        span_starts = run_starts(text_indices * np.int64(len(label_names)) + labels)
        spans = to_struct_array(
            lang=label_names.take(labels[span_starts]),
            first_word=span_starts - offsets(words.lengths)[text_indices[span_starts]],
            n_words=np.diff(span_starts, append=len(labels)),
        )
        return to_struct_array(
            lang_pred=label_names.take(
                np.where(
                    words.lengths > 0,
                    expected_counts.argmax(axis=0),
                    len(self.languages),
                )
            ),
            score=np.minimum(
                expected_counts.max(axis=0) / np.maximum(words.lengths, 1), 1.0
            ),
            spans=to_list_array(
                spans, np.bincount(text_indices[span_starts], minlength=len(texts))
            ),
        )

    def _features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, feature indices) for each feature template."""
        word_indices = np.arange(len(words))
        lexicon_indices = pc.index_in(words, self.lexicon.cast(words.type)).fill_null(
            len(self.lexicon)
        )
        yield word_indices, _HASHED_FEATURES + lexicon_indices.to_numpy()

        word_lengths = pc.utf8_length(words).to_numpy()
        chars = code_points(words, "")
        char_to_word = row_indices(word_lengths)
        word_offsets = offsets(word_lengths)
        ngram_hashes = np.ones(len(chars) + 1, np.uint64)
        for n in range(1, _LONGEST_AFFIX + 1):
            ngram_hashes = extend_hashes(ngram_hashes[:-1], chars[n - 1 :])
            if n <= _LONGEST_NGRAM:
                within_word = char_to_word[: len(ngram_hashes)] == char_to_word[n - 1 :]
                yield char_to_word[: len(ngram_hashes)][within_word], _feature_indices(
                    ngram_hashes[within_word]
                )
            eligible_words = word_indices[word_lengths >= n]
            yield eligible_words, _feature_indices(
                extend_hashes(ngram_hashes[word_offsets[eligible_words]], ord("^"))
            )
            yield eligible_words, _feature_indices(
                extend_hashes(
                    ngram_hashes[word_offsets[eligible_words + 1] - n], ord("$")
                )
            )

    def _posteriors(
        self, words: TokenizedTexts, features: Iterable
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.zeros((len(self.languages), len(words.distinct)))
        for word_indices, feature_indices in features:
            for language_scores, weights in zip(scores, self.weights, strict=True):
                language_scores += np.bincount(
                    word_indices, weights[feature_indices], len(language_scores)
                )
        return forward_backward(
            potentials(scores.T).take(words.codes, axis=0),
            words.lengths,
            self.transitions,
        )

    def _learn(
        self,
        batch: TokenizedTexts,
        labels: np.ndarray,
        weight_accumulator: np.ndarray,
        transition_accumulator: np.ndarray,
    ) -> None:
        """Apply one AdaGrad update. The gradient is the observed minus expected count of each feature and transition."""
        word_indices, feature_indices = map(
            np.concatenate, zip(*self._features(batch.distinct), strict=True)
        )
        posteriors, expected_transitions = self._posteriors(
            batch, [(word_indices, feature_indices)]
        )
        feature_indices, active_features = pd.factorize(feature_indices)
        for language, posterior in enumerate(posteriors.T):
            gradient = np.bincount(
                feature_indices,
                np.bincount(batch.codes, (labels == language) - posterior)[
                    word_indices
                ],
            )
            weight_accumulator[language, active_features] += gradient**2
            self.weights[language, active_features] += (
                _LEARNING_RATE
                * gradient
                / np.sqrt(weight_accumulator[language, active_features])
            )

        gradient = -expected_transitions
        non_initial_positions = np.flatnonzero(concat_ranges(0, batch.lengths))
        np.add.at(
            gradient,
            (labels[non_initial_positions - 1], labels[non_initial_positions]),
            1,
        )
        transition_accumulator += gradient**2
        self.transitions += _LEARNING_RATE * gradient / np.sqrt(transition_accumulator)


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & _HASHED_FEATURES - 1


def _generate_training_batches(
    lengths: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split texts into random spans, shuffle them into sequences and yield (word positions, sequence lengths) per batch."""
    positions = concat_ranges(0, lengths)
    span_starts = np.flatnonzero(
        (positions == 0) | (rng.random(len(positions)) < 1 / _MEAN_RUN_WORDS)
    )
    span_lengths = np.diff(span_starts, append=len(positions))
    order = rng.permutation(len(span_starts))
    for batch_start in range(0, len(order), _RUNS_PER_CHAIN * _CHAINS_PER_BATCH):
        spans = order[batch_start : batch_start + _RUNS_PER_CHAIN * _CHAINS_PER_BATCH]
        yield concat_ranges(span_starts[spans], span_lengths[spans]), np.add.reduceat(
            span_lengths[spans], np.arange(0, len(spans), _RUNS_PER_CHAIN)
        )
