"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd

from sparecast.llm.arrays import offsets
from sparecast.llm.ngram_blocks import END, Ngrams
from sparecast.llm.ngram_counts import NgramStatistics

_ROOT_STATE = 0
_LANE_TOKENS = 128


class BackoffAutomaton:
    """The subset of the corpus automaton that is reachable from the texts in one block.

    Each state is a context shorter than the model order. Each observed n-gram is an arc from its prefix, weighted by
    its log10 probability under interpolated absolute discounting. A state's failure arc backs off to its context
    without the first word, and carries the discounted probability mass. The root has an arc for every word.
    """

    def __init__(
        self,
        levels: Sequence[Ngrams],
        statistics: Iterable[NgramStatistics],
        unigrams: np.ndarray,
        discount: float,
    ) -> None:
        self._order = len(levels)
        self._vocabulary = len(unigrams)
        state_offsets = offsets(
            np.array([1, *(len(ngrams.prefix) for ngrams in levels)])
        )
        keys = []
        targets = []
        weights = []
        backoff_states = [[_ROOT_STATE]]
        backoff_weights = [[0.0]]
        probs = unigrams
        observed = np.arange(len(unigrams))
        context_counts = None
        backoff_mass = None
        for order, (ngrams, (counts, follower_counts, _)) in enumerate(
            zip(levels, statistics, strict=True), 1
        ):
            if order > 1:
                discounted = (
                    np.maximum(counts - discount, 0) / context_counts[ngrams.prefix]
                )
                probs = discounted + backoff_mass[ngrams.prefix] * probs[ngrams.suffix]
                observed = np.flatnonzero(counts)
            context_offset = state_offsets[order - 1]
            keys.append(
                (context_offset + ngrams.prefix[observed]) * self._vocabulary
                + ngrams.last_word[observed]
            )
            weights.append(np.log10(probs[observed]))
            if order == self._order:
                targets.append(context_offset + ngrams.suffix[observed])
            else:
                targets.append(state_offsets[order] + observed)
                context_counts = np.maximum(counts, 1)
                backoff_mass = np.where(
                    follower_counts > 0,
                    discount * follower_counts / context_counts,
                    1.0,
                )
                backoff_states.append(context_offset + ngrams.suffix)
                backoff_weights.append(np.log10(backoff_mass))
        self._arcs = pd.Index(np.concatenate(keys))
        self._targets = np.concatenate(targets)
        self._weights = np.concatenate(weights)
        self._fallbacks = np.concatenate(backoff_states)
        self._fallback_weights = np.concatenate(backoff_weights)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The sequence is split into lanes that advance in lockstep. A state depends only on the last `order - 1` tokens,
        so a lane that warms up on those tokens starts in exactly the state in which the previous lane ends.
        """
        warmup = self._order - 1
        padded = np.pad(
            tokens, (warmup, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, warmup + _LANE_TOKENS)[
            ::_LANE_TOKENS
        ]
        states = np.full(len(lanes), _ROOT_STATE)
        log_probs = [self._step(states, words) for words in lanes.T.copy()]
        return np.column_stack(log_probs[warmup:]).reshape(-1)[: len(tokens)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one word, backing off until an arc matches. Return each lane's path weight."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._vocabulary + words[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            log_probs[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            log_probs[pending] += self._fallback_weights[states[pending]]
            states[pending] = self._fallbacks[states[pending]]
        return log_probs
