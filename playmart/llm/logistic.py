"""Logistic regression on sparse binary features, for training samples of a bounded size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_TOLERANCE = 1e-4
_MAX_ITERATIONS = 1000
_LBFGS_HISTORY_SIZE = 10


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sum_rows(
    values: np.ndarray, row_ids: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum ``values[row_ids]`` by ``group_ids``, returning one row for each of ``n_groups``."""
    return np.stack(
        [np.bincount(group_ids, column[row_ids], n_groups) for column in values.T],
        axis=1,
    )


def fit_logistic(
    examples: Sequence[np.ndarray], targets: np.ndarray, n_features: int, ridge: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return weights indexed by feature and class.

    Each example is an array of active feature indices, and its row of ``targets`` holds the class
    probabilities. To fit an intercept, add the same feature to every example.
    """
    example_ids = np.repeat(
        np.arange(len(examples)), [len(example) for example in examples]
    )
    feature_ids = np.concatenate([np.empty(0, np.intp), *examples])

    def compute_loss_and_gradient(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = flat_weights.reshape(n_features, targets.shape[1])
        probs = softmax(sum_rows(weights, feature_ids, example_ids, len(examples)))
        loss = (
            ridge * (flat_weights @ flat_weights) / 2
            - (targets * np.log(probs + 1e-300)).sum()
        )
        return (
            loss,
            sum_rows(probs - targets, example_ids, feature_ids, n_features).ravel()
            + ridge * flat_weights,
        )

    initial_weights = np.zeros(n_features * targets.shape[1])
    return minimise(compute_loss_and_gradient, initial_weights).reshape(
        n_features, targets.shape[1]
    )


def minimise(loss_fn, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex ``loss_fn``, which returns ``(loss, gradient)``, using L-BFGS."""
    loss, gradient = loss_fn(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(step @ gradient) <= _TOLERANCE:
            break
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
        history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: list) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the most recent ``(step, gradient delta)`` pairs."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    for step, grad_delta in history[-1:]:
        vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (alpha - grad_delta @ vector / (step @ grad_delta))
    return vector
