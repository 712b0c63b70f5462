"""A linear-chain conditional random field with binary tags, over hashed token features.

The score of a tag sequence is the sum of the feature weights and bias of each positive token, plus the transition
weight `bond` for each pair of adjacent positive tokens. With two tags, this is as expressive as a full transition
matrix.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Tokens are split into lanes (chunks) of this length, and message passing is vectorised across lanes.
LANE = 128
# Scores are clipped to this magnitude so that the odds cannot overflow.
SCORE_LIMIT = 60.0


class LinearChainCRF(NamedTuple):
    """Model parameters. `features` holds the sorted feature hashes; any other feature has zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bond: float

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the probability that each token is positive.

        `features` has shape (feature type, token), and `is_start` flags the first token of each sequence.
        """
        # Few tokens have a weighted feature, so prefilter with a lookup table on the low hash bits before searching.
        hash_mask = np.uint64((1 << 20) - 1)
        maybe_known = np.zeros(1 << 20, bool)
        maybe_known[self.features & hash_mask] = True
        feature_type, token = np.nonzero(
            maybe_known[(features & hash_mask).view(np.int64)]
        )
        feature_index = np.searchsorted(
            self.features, features[feature_type, token]
        ).clip(max=len(self.features) - 1)
        weights = self.weights[feature_index] * (
            self.features[feature_index] == features[feature_type, token]
        )
        return forward_backward(
            self.bias + np.bincount(token, weights, len(is_start)), is_start, self.bond
        )[0]


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal probability and its forward odds, given only the sequence up to that token."""
    odds = np.exp(scores.clip(-SCORE_LIMIT, SCORE_LIMIT))
    forward_odds = odds * _compute_forward_messages(odds, is_start, transition_weight)
    marginal_odds = (
        forward_odds
        * _compute_forward_messages(
            odds[::-1], np.roll(is_start, -1)[::-1], transition_weight
        )[::-1]
    )
    return marginal_odds / (1 + marginal_odds), forward_odds


def fit(
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    l2: float,
    iterations: int,
) -> LinearChainCRF:
    """Maximise the L2-regularised likelihood of the tags. Only features seen on a positive token get a weight."""
    vocabulary = np.unique(features[:, tags])
    if not tags.any():
        return LinearChainCRF(vocabulary, np.empty(0), -SCORE_LIMIT, 0.0)
    feature_index = np.searchsorted(vocabulary, features)
    feature_type, token = np.nonzero(
        np.append(vocabulary, np.uint64(0))[feature_index] == features
    )
    feature_index = feature_index[feature_type, token]
    observed_pairs = np.count_nonzero(tags[1:] & tags[:-1] & ~is_start[1:])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, transition_weight) = params[:-2], params[-2:]
        scores = (bias + np.bincount(token, weights[feature_index], len(tags))).clip(
            -SCORE_LIMIT, SCORE_LIMIT
        )
        marginals, forward_odds = forward_backward(scores, is_start, transition_weight)
        conditional_odds = np.exp(transition_weight) * forward_odds[:-1]
        expected_pairs = (marginals[1:] * conditional_odds / (1 + conditional_odds))[
            ~is_start[1:]
        ].sum()
        loss = (
            np.log1p(forward_odds).sum()
            - scores[tags].sum()
            - transition_weight * observed_pairs
        )
        residuals = marginals - tags
        grad_weights = np.bincount(feature_index, residuals[token], len(vocabulary))
        gradient = np.append(
            grad_weights, [residuals.sum(), expected_pairs - observed_pairs]
        )
        return loss + l2 / 2 * params @ params, gradient + l2 * params

    initial_params = np.zeros(len(vocabulary) + 2)
    initial_params[-2] = np.log(tags.mean())
    support = np.append(
        np.bincount(feature_index, tags[token], len(vocabulary)),
        [tags.sum(), observed_pairs],
    )
    fitted_params = _minimise_lbfgs(
        objective, initial_params, 1 / np.sqrt(support + 1), iterations
    )
    return LinearChainCRF(
        vocabulary,
        fitted_params[:-2],
        float(fitted_params[-2]),
        float(fitted_params[-1]),
    )


def _compute_forward_messages(
    odds: np.ndarray, is_start: np.ndarray, transition_weight: float
) -> np.ndarray:
    """Return the factor by which the preceding tokens in its sequence scale each token's odds.

    Each lane depends on the previous lane's outgoing message. Sweeps repeat until these messages converge, which
    usually takes two, since the influence of earlier tokens decays quickly.
    """
    padding = -len(odds) % LANE
    lane_odds = np.append(odds, np.ones(padding)).reshape(-1, LANE).T.copy()
    lane_is_start = (
        np.append(is_start, np.ones(padding, bool)).reshape(-1, LANE).T.copy()
    )
    messages = np.empty_like(lane_odds)
    incoming = np.ones(lane_odds.shape[1])
    transition_factor = np.exp(np.clip(transition_weight, -SCORE_LIMIT, SCORE_LIMIT))
    while True:
        message = incoming
        for t in range(LANE):
            messages[t] = np.where(lane_is_start[t], 1, message)
            belief = messages[t] * lane_odds[t]
            message = (1 + transition_factor * belief) / (1 + belief)
        if np.allclose(
            next_incoming := np.roll(message, 1), incoming, rtol=1e-12, atol=0
        ):
            return messages.T.ravel()[: len(odds)]
        incoming = next_incoming


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, preconditioner: np.ndarray, iterations: int
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. `preconditioner` is the initial inverse Hessian diagonal."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(iterations):
        direction, alphas = gradient.copy(), []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        direction *= preconditioner
        if history:
            param_delta, grad_delta = history[-1]
            direction *= (
                param_delta @ grad_delta / (grad_delta @ (preconditioner * grad_delta))
            )
        for (param_delta, grad_delta), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        step = -direction / max(1, np.abs(direction).max() / 4)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-9:
            step /= 2
        if loss - trial[0] <= 1e-5 * loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
