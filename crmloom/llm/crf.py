"""A linear-chain conditional random field with two tags: inside a span, or outside.

A tag sequence's score is the sum of its inside tokens' feature weights, plus a ``coupling`` for
each pair of adjacent inside tokens. With two tags, any transition matrix reduces to this form.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

FEATURES = 1 << 22
_PRECISION = 1e-9
_CORRECTIONS = 10


@dataclass(frozen=True)
class Crf:
    """CRF parameters: a weight for each of the ``FEATURES`` hashed features, and the coupling.

    Input sequences are concatenated. ``features`` has one row per template and one column per
    token, and ``has_prev`` marks the tokens that belong to the same sequence as the previous token.
    """

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        has_prev: np.ndarray,
        tags: np.ndarray,
        penalty: float,
    ) -> "Crf":
        """Maximise the likelihood of ``tags`` under an L2 ``penalty``."""
        active_features = np.unique(features)
        features = [np.searchsorted(active_features, row) for row in features]
        num_inside_pairs = np.count_nonzero(tags[1:] & tags[:-1] & has_prev[1:])

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            scores = sum(parameters[row] for row in features)
            coupling = parameters[-1]
            forward, backward = _forward_backward(scores, has_prev, coupling)
            marginals = sigmoid(forward + backward - scores)
            pair_marginals = (
                marginals[1:] * sigmoid(forward[:-1] + coupling) * has_prev[1:]
            )
            gradient = sum(
                np.bincount(row, marginals - tags, len(parameters)) for row in features
            )
            gradient[-1] = pair_marginals.sum() - num_inside_pairs
            neg_log_likelihood = (
                softplus(forward).sum()
                - scores[tags].sum()
                - coupling * num_inside_pairs
            )
            l2_gradient = penalty * parameters
            return (
                neg_log_likelihood + _dot(l2_gradient, parameters) / 2,
                gradient + l2_gradient,
            )

        parameters = minimise(loss, np.zeros(len(active_features) + 1))
        weights = np.zeros(FEATURES, np.float32)
        weights[active_features] = parameters[:-1]
        return cls(weights, float(parameters[-1]))

    def marginals(self, features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Return each token's probability of being inside a span, given its whole sequence."""
        return self.marginals_from(self.scores(features), has_prev)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score for the inside tag, independent of adjacent tags."""
        return self.weights[features].sum(axis=0, dtype=float)

    def marginals_from(self, scores: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Compute ``marginals`` from precomputed emission ``scores``."""
        forward, backward = _forward_backward(scores, has_prev, self.coupling)
        return sigmoid(forward + backward - scores)


def _forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    has_next = np.roll(has_prev, -1)
    backward = _forward_pass(scores[::-1], has_next[::-1], coupling)[::-1]
    return _forward_pass(scores, has_prev, coupling), backward


def _forward_pass(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> np.ndarray:
    """Return the log odds of each token's tag given the sequence up to that token.

    Uses vectorized fixed-point iteration: update all tokens at once, then only those whose
    predecessor changed. The update is a contraction, so it converges in a few iterations
    regardless of sequence length.
    """
    log_odds = scores.copy()
    stale_indices = np.flatnonzero(has_prev)
    has_next = np.roll(has_prev, -1)
    while len(stale_indices):
        prev_log_odds = log_odds[stale_indices - 1]
        updated = (
            scores[stale_indices]
            + softplus(prev_log_odds + coupling)
            - softplus(prev_log_odds)
        )
        has_changed = np.abs(updated - log_odds[stale_indices]) > _PRECISION
        log_odds[stale_indices] = updated
        stale_indices = stale_indices[has_changed & has_next[stale_indices]] + 1
    return log_odds


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimise a strictly convex ``loss`` using L-BFGS with a backtracking line search.

    ``loss`` must return both its value and its gradient.
    """
    value, gradient = loss(point)
    history = deque(maxlen=_CORRECTIONS)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
        else:
            direction /= 1 + _dot(gradient, gradient) ** 0.5
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)
            ) * step

        while (trial := loss(point + direction))[0] > value + 1e-4 * _dot(
            gradient, direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        point, improvement, (value, gradient) = (
            point + direction,
            value - trial[0],
            trial,
        )
        if improvement <= 1e-4 * value:
            break
    return point


def softplus(values: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + exp(values))`` without overflow."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads would compete with Spark's."""
    return np.einsum("i,i", left, right)
