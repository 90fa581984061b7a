"""Linear-chain conditional random field (CRF) for BIO tagging.

Features are indices into a single weight table, passed as an array of shape (templates, tokens). Only differences
between tag scores matter, so the `OUTSIDE` score is fixed at 0. Every sequence starts and ends in the `OUTSIDE` state.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)

# Training sequence length, and the number of sequences per AdaGrad mini-batch.
CHAIN_TOKENS = 32
CHAINS_PER_STEP = 256
EPOCHS = 6
LEARNING_RATE = 0.5


class Crf(NamedTuple):
    """CRF parameters: per-feature weights for `BEGIN` and `INSIDE`, and the tag transition matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return each token's emission scores for the three tags."""
        scores = sum(self.weights.take(template, axis=0) for template in features)
        return np.concatenate([np.zeros_like(scores[..., :1]), scores], axis=-1)


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags for each sequence delimited by `offsets`.

    A token whose emission scores are too low for any transition to compensate is `OUTSIDE` on the best path. These
    tokens split the sequences into short segments, which are decoded as one vectorised batch. The result is
    identical to decoding each sequence in full.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    max_gains = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
    candidates = np.flatnonzero(
        (emissions[:, BEGIN] > -max_gains[BEGIN])
        | (emissions[:, INSIDE] > -max_gains[INSIDE])
    )
    starts = np.flatnonzero(
        (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
    )
    lengths = np.diff(starts, append=len(candidates))
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    best_scores = emissions[candidates].astype(np.float64)
    backpointers = np.zeros((len(candidates), 3), np.int8)
    best_scores[starts] += transitions[OUTSIDE]
    for step in range(1, len(active_counts)):
        positions = starts[: active_counts[step]] + step
        path_scores = best_scores[positions - 1][:, :, None] + transitions
        best_scores[positions] += path_scores.max(axis=1)
        backpointers[positions] = path_scores.argmax(axis=1)

    best_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step in reversed(range(1, len(active_counts))):
        positions = starts[: active_counts[step]] + step
        best_tags[positions - 1] = backpointers[positions, best_tags[positions]]
    tags = np.full(len(emissions), OUTSIDE, np.int8)
    tags[candidates] = best_tags
    return tags


def fit_crf(features: np.ndarray, tags: np.ndarray, table_size: int) -> Crf:
    """Fit a CRF by maximising the conditional likelihood of the tags. Training is deterministic."""
    sequences = np.resize(
        np.arange(len(tags)), (-(-len(tags) // CHAIN_TOKENS), CHAIN_TOKENS)
    )
    model = Crf(np.zeros((table_size, 2), np.float32), np.zeros((3, 3)))
    accumulators = [np.ones_like(param) for param in model]
    rng = np.random.RandomState(0)
    for _ in range(EPOCHS):
        shuffled = rng.permutation(sequences)
        for start in range(0, len(shuffled), CHAINS_PER_STEP):
            batch = shuffled[start : start + CHAINS_PER_STEP].T
            for param, acc, grad in zip(
                model,
                accumulators,
                compute_gradients(model, features[:, batch], tags[batch]),
            ):
                acc += grad**2
                param += LEARNING_RATE * grad / np.sqrt(acc)
    return model


def compute_gradients(
    model: Crf, features: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-likelihood gradients (observed minus expected counts) for tags of shape (steps, sequences).

    The sequences are slices of longer ones, so they may start and end with any tag.
    """
    emissions = model.emissions(features).astype(np.float64)
    factors = np.exp(emissions - emissions.max(axis=-1, keepdims=True))
    transition_factors = np.exp(model.transitions)
    forward = factors.copy()
    backward = np.ones_like(factors)
    for step in range(1, len(factors)):
        forward[step] = _normalise(
            forward[step - 1] @ transition_factors * factors[step]
        )
        backward[-1 - step] = _normalise(
            (backward[-step] * factors[-step]) @ transition_factors.T
        )

    one_hot_tags = np.eye(3)[tags]
    errors = (one_hot_tags - _normalise(forward * backward)).reshape(-1, 3)
    weight_grads = [
        np.bincount(
            features.ravel(), np.tile(errors[:, tag], len(features)), len(model.weights)
        )
        for tag in (BEGIN, INSIDE)
    ]
    pair_scores = (
        forward[:-1, :, :, None]
        * transition_factors
        * (factors * backward)[1:, :, None, :]
    )
    expected_counts = _normalise(pair_scores.reshape(-1, 9)).sum(axis=0)
    observed_counts = np.bincount((3 * tags[:-1] + tags[1:]).ravel(), minlength=9)
    return np.stack(weight_grads, axis=1, dtype=np.float32), (
        observed_counts - expected_counts
    ).reshape(3, 3)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
