"""Cumulative-link (proportional odds) regression on sparse rows: P(grade > k) = logistic(w.x - threshold k)."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from transitloom.llm.arrays import group_sums

# Second derivative of a row's loss with respect to its score, once the model fits most rows well.
_DEFAULT_CURVATURE = 0.002


class SparseRows(NamedTuple):
    """A CSR matrix: row ``r`` has feature indices ``columns[bounds[r]:bounds[r + 1]]`` and the matching ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the inner product of each row with ``weights``."""
        return group_sums(weights[self.columns] * self.values, self.bounds)

    def weighted_sum(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, np.diff(self.bounds)),
            n_features,
        )


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)) without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    blocks: Sequence[tuple[SparseRows, np.ndarray]],
    n_levels: int,
    prior_std: np.ndarray,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of the weights and ``n_levels - 1`` increasing thresholds from (rows, labels) blocks.

    Each weight has a zero-mean normal prior with its standard deviation in ``prior_std``. The gaps between
    thresholds are fitted in log space, which keeps the thresholds ordered.
    """
    n_features = len(prior_std)
    # Diagonal preconditioning: rescale the weights so the loss has similar curvature along each one.
    sum_squares = sum(
        np.bincount(rows.columns, rows.values**2, n_features) for rows, _ in blocks
    )
    l2_penalty = 1 / (1 + _DEFAULT_CURVATURE * sum_squares * prior_std**2)
    scale = prior_std * np.sqrt(l2_penalty)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features] * scale, np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        loss = l2_penalty @ params[:n_features] ** 2 / 2
        weight_grad = np.zeros(n_features)
        edge_grad = np.zeros(n_levels + 1)
        for rows, labels in blocks:
            score = rows.times(weights)
            logit_below = edges[labels] - score
            logit_above = score - edges[labels + 1]
            width = np.diff(edges)[labels]
            loss += np.sum(
                np.logaddexp(0, logit_below)
                + np.logaddexp(0, logit_above)
                - np.log(-np.expm1(-width))
            )
            p_below = logistic(logit_below)
            p_above = logistic(logit_above)
            width_term = np.exp(-width) / -np.expm1(-width)
            weight_grad += rows.weighted_sum(p_above - p_below, n_features)
            edge_grad += np.bincount(labels, p_below + width_term, n_levels + 1)
            edge_grad -= np.bincount(labels + 1, p_above + width_term, n_levels + 1)
        threshold_param_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * [
            1,
            *np.diff(thresholds),
        ]
        return loss, np.concatenate(
            [
                weight_grad * scale + l2_penalty * params[:n_features],
                threshold_param_grad,
            ]
        )

    return unpack(
        _minimize(objective, np.zeros(n_features + n_levels - 1), max_iterations)
    )


def _minimize(
    objective: Callable, params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimize using L-BFGS with a backtracking line search. ``objective`` returns a value and its gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    value, gradient = objective(params)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1.0, np.abs(step).max())
        if -gradient @ step < 1e-6 * value:
            break
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (value, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        vector = vector * (step @ grad_delta / (grad_delta @ grad_delta))
    for step, grad_delta in history:
        vector = (
            vector + (alphas.pop() - grad_delta @ vector / (step @ grad_delta)) * step
        )
    return vector
