"""Cumulative-link (proportional odds) regression on sparse rows (McCullagh, 1980).

All grades share one weight vector, which maps a row to a latent score. Increasing thresholds divide
the scores into grades: P(grade > k) = sigmoid(score - thresholds[k]).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from perkmill.llm.arrays import owners, segment_sums

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseRows(NamedTuple):
    """A feature matrix in CSR format: feature indices, values and row bounds."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the latent score of each row."""
        return segment_sums(weights[self.features] * self.values, self.bounds)


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a probability matrix with one row per score and one column per grade."""
    prob_above = _sigmoid(scores[:, None] - thresholds)
    return -np.diff(prob_above, axis=1, prepend=1.0, append=0.0)


def fit_ordinal(
    rows: SparseRows, grades: np.ndarray, n_features: int, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with L2 penalty `ridge` / 2 * ||weights||^2.

    Grades are zero-based, and each must occur. To keep the thresholds ordered, they are
    parameterised as the first threshold and the logs of the gaps.
    """
    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / max(len(grades), 1)
    if not len(cumulative_probs):
        return np.zeros(n_features), np.zeros(0)
    log_odds = np.log(cumulative_probs / (1 - cumulative_probs))
    row_indices = owners(rows.bounds)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            params, [n_features, n_features + 1]
        )
        return weights, np.cumsum(np.append(first_threshold, np.exp(log_gaps)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        # P(grade) = sigmoid(upper - score) * sigmoid(score - lower) * (1 - exp(lower - upper))
        weights, thresholds = unpack_params(params)
        cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
        scores = rows.scores(weights)
        lower = cutpoints[grades]
        upper = cutpoints[grades + 1]
        logit_above = scores - upper
        logit_below = lower - scores
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, logit_above)
            + np.logaddexp(0, logit_below)
            - np.log(gap_factor)
        )
        prob_above = _sigmoid(logit_above)
        prob_below = _sigmoid(logit_below)
        gap_grad = 1 / gap_factor - 1
        entry_grad = (prob_above - prob_below)[row_indices] * rows.values
        weight_grad = (
            np.bincount(rows.features, entry_grad, n_features) + ridge * weights
        )
        threshold_grad = np.bincount(grades, prob_below + gap_grad)[1:]
        threshold_grad -= np.bincount(grades, prob_above + gap_grad)[:-1]
        threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return loss + ridge / 2 * weights @ weights, np.append(
            weight_grad, threshold_param_grad
        )

    initial_params = np.concatenate(
        (np.zeros(n_features), log_odds[:1], np.log(np.diff(log_odds)))
    )
    return unpack_params(_minimize(objective, initial_params))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimize(
    objective: Objective, params: np.ndarray, max_steps: int = 300
) -> np.ndarray:
    """Minimise the objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_newton_step(gradient, history)
        if -(gradient @ step) <= 1e-9 * max(loss, 1):
            break
        with np.errstate(all="ignore"):
            while (
                not (trial := objective(params + step))[0]
                <= loss + 1e-4 * gradient @ step
            ):
                step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
