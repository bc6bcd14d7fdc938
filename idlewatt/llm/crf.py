"""A linear-chain conditional random field (CRF) with binary labels.

Sequences are concatenated into one array, and the boolean mask ``starts`` marks the first position
of each. With two labels, a forward or backward message reduces to a scalar: the odds of label 1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Clip log-odds to avoid overflow. At this magnitude the label is effectively certain.
MAX_LOG_ODDS = 60.0
MAX_STEPS = 80


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission ``weights`` for label 1 and ``transitions[a, b]`` scores from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        _, forward, backward = self._forward_backward(features, starts)
        return 1 - 1 / (1 + forward * backward)

    def loss(
        self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights first, then transitions)."""
        odds, forward, backward = self._forward_backward(features, starts)
        potentials = _clipped_exp(self.transitions)
        non_start_idx = np.flatnonzero(~starts)
        left = np.stack(
            [np.ones(len(non_start_idx)), forward[non_start_idx - 1]], axis=1
        )
        right = np.stack(
            [np.ones(len(non_start_idx)), (odds * backward)[non_start_idx]], axis=1
        )
        joint = left[:, :, None] * potentials * right[:, None, :]
        expected = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0).ravel()
        observed = np.bincount(
            2 * labels[non_start_idx - 1] + labels[non_start_idx], minlength=4
        )

        ends = np.roll(starts, -1)
        log_partition = (
            np.log(left @ potentials[:, 0]).sum() + np.log1p(forward[ends]).sum()
        )
        score = labels @ np.log(odds) + observed @ np.log(potentials).ravel()
        residuals = 1 - 1 / (1 + forward * backward) - labels
        return log_partition - score, np.concatenate(
            [residuals @ features, expected - observed]
        )

    def _forward_backward(
        self, features: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the emission, forward and backward odds at each position.

        The forward odds include the position's own emission; the backward odds do not.
        """
        odds = _clipped_exp(features @ self.weights)
        potentials = _clipped_exp(self.transitions)
        backward = _forward_messages(
            odds[::-1], np.roll(starts, -1)[::-1], potentials.T
        )[::-1]
        return odds, odds * _forward_messages(odds, starts, potentials), backward


def fit_field(
    features: np.ndarray, starts: np.ndarray, labels: np.ndarray, ridge: float
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with an L2 penalty of ``ridge / 2 * ||params||^2``."""

    def build_crf(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_crf(params).loss(features, starts, labels)
        return loss + ridge / 2 * params @ params, gradient + ridge * params

    # The Hessian of plain logistic regression at zero is a good initial estimate.
    n_features = features.shape[1]
    hessian = np.eye(n_features + 4) * len(labels) / 4
    hessian[:n_features, :n_features] = features.T @ features / 4
    return build_crf(
        _minimise(objective, np.linalg.inv(hessian + ridge * np.eye(n_features + 4)))
    )


def _clipped_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS))


def _forward_messages(
    odds: np.ndarray, starts: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Return the incoming forward message at each position, excluding its own emission."""
    (t00, t01), (t10, t11) = potentials.tolist()
    messages, belief = [], 1.0
    for emission, is_start in zip(odds.tolist(), starts.tolist()):
        message = 1.0 if is_start else (t01 + belief * t11) / (t00 + belief * t10)
        messages.append(message)
        belief = message * emission
    return np.array(messages)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], inv_hessian: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search from zero, given an initial inverse Hessian."""
    params = np.zeros(len(inv_hessian))
    loss, gradient = objective(params)
    for _ in range(MAX_STEPS):
        step = -inv_hessian @ gradient
        while -gradient @ step > 1e-6:
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * gradient @ step:
                break
            step /= 2
        else:
            return params
        gradient_delta = new_gradient - gradient
        if (curvature := step @ gradient_delta) > 0:
            correction = (
                np.eye(len(params)) - np.outer(step, gradient_delta) / curvature
            )
            inv_hessian = (
                correction @ inv_hessian @ correction.T
                + np.outer(step, step) / curvature
            )
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params
