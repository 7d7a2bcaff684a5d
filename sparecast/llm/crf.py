"""Batched forward-backward inference for linear-chain CRFs."""

from __future__ import annotations

import numpy as np

from sparecast.llm.arrays import offsets, concat_ranges, row_indices

# Floor on a label's score relative to the word's best label, to prevent underflow in products.
_MIN_SCORE = -25.0
_CHUNK_LENGTH = 2048
# A transfer matrix costs one pass per label. Above this many labels, it is faster not to chunk.
_MAX_LABELS_FOR_CHUNKING = 32


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores into positive potentials, scaled so that each row's maximum is 1."""
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_SCORE)
    ).astype(np.float32)


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transition_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label posteriors at each position and the expected transition counts.

    `emissions` holds the concatenated `potentials` of all sequences, and `transition_scores` the label-to-label scores.
    Long sequences are split into chunks that are processed as one batch. Each chunk first receives the exact forward
    and backward messages from the rest of its sequence, so chunking does not affect the results.
    """
    transitions = np.exp(transition_scores - transition_scores.max()).astype(np.float32)
    chunk_counts = -(-lengths // _CHUNK_LENGTH)
    if chunk_counts.max(initial=0) <= 1 or len(transitions) > _MAX_LABELS_FOR_CHUNKING:
        return _batched_forward_backward(emissions, lengths, transitions)

    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        np.repeat(lengths, chunk_counts) - chunk_indices * _CHUNK_LENGTH, _CHUNK_LENGTH
    )
    split_chunks = np.flatnonzero(np.repeat(chunk_counts > 1, chunk_counts))
    starts = offsets(chunk_lengths)[split_chunks]
    continuation_chunks = np.flatnonzero(chunk_indices[split_chunks])
    matrices = _transfer_matrices(
        emissions, starts, chunk_lengths[split_chunks], transitions
    )
    # `alpha` is the forward message into each chunk's first position, `beta` the backward message into its last.
    alpha = np.ones(matrices.shape[:2])
    beta = np.ones(matrices.shape[:2])
    boundary_counts = np.zeros(transitions.shape)
    for chunk in continuation_chunks:
        alpha[chunk] = _normalize(alpha[chunk - 1] @ matrices[chunk - 1] @ transitions)
    for chunk in continuation_chunks[::-1]:
        weighted_beta = matrices[chunk] @ beta[chunk]
        beta[chunk - 1] = _normalize(transitions @ weighted_beta)
        boundary_counts += _normalize(
            np.outer(alpha[chunk - 1] @ matrices[chunk - 1], weighted_beta)
            * transitions
        )

    adjusted_emissions = emissions.copy()
    adjusted_emissions[starts] *= alpha
    adjusted_emissions[starts + chunk_lengths[split_chunks] - 1] *= beta
    posteriors, within_chunk_counts = _batched_forward_backward(
        adjusted_emissions, chunk_lengths, transitions
    )
    return posteriors, boundary_counts + within_chunk_counts


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()


def _transfer_matrices(
    emissions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Compute each chunk's total path weight for every (first label, last label) pair, up to a scale factor."""
    matrices = emissions[starts, None, :] * np.eye(len(transitions))
    for step in range(1, lengths.max()):
        active = np.flatnonzero(lengths > step)
        products = (
            matrices[active] @ transitions * emissions[starts[active] + step, None, :]
        )
        matrices[active] = products / products.max(axis=(1, 2), keepdims=True)
    return matrices


def _batched_forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on sequences packed in time-major order, longest first, so each time step is one slice."""
    ones = np.ones((len(transitions), 1), np.float32)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    packed_indices = (
        offsets(batch_sizes)[concat_ranges(0, lengths)]
        + np.argsort(np.argsort(-lengths, kind="stable"))[row_indices(lengths)]
    )
    steps = list(zip(offsets(batch_sizes).tolist(), batch_sizes.tolist(), strict=False))
    weighted_beta = np.empty_like(emissions)
    weighted_beta[packed_indices] = emissions

    beliefs, previous = weighted_beta.copy(), None
    for start, count in steps:
        current = beliefs[start : start + count]
        if previous is not None:
            current *= previous[:count] @ transitions
        current /= current @ ones
        previous = current

    # Backward pass: `weighted_beta` becomes the emission times the backward message, and `beliefs` the posterior.
    transition_counts = np.zeros(transitions.shape)
    for (start, _), (next_start, count) in zip(
        steps[-2::-1], steps[:0:-1], strict=True
    ):
        current = beliefs[start : start + count]
        next_weighted_beta = weighted_beta[next_start : next_start + count]
        beta = next_weighted_beta @ transitions.T
        scale = 1 / ((current * beta) @ ones)
        transition_counts += (current * scale).T @ next_weighted_beta
        beta *= scale
        current *= beta
        weighted_beta[start : start + count] *= beta
    return beliefs[packed_indices], transition_counts * transitions
