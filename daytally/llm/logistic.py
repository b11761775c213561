"""Sparse logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np

from daytally.llm.arrays import lengths_to_offsets, offsets_to_item_indices


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray,
    offsets: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    l1: float = 1.0,
    l2: float = 1.0,
    epochs: int = 40,
) -> tuple[np.ndarray, float]:
    """Minimise the log loss plus an elastic-net penalty by coordinate descent; return coefficients and bias.

    Example `i` has the value `scales[f]` for each `f` in `features[offsets[i]:offsets[i + 1]]`, and zero elsewhere.
    """
    sorted_rows = offsets_to_item_indices(offsets)[np.argsort(features, kind="stable")]
    rows_by_feature = np.split(
        sorted_rows,
        lengths_to_offsets(np.bincount(features, minlength=len(scales)))[1:-1],
    )
    bias = float(np.log(labels.mean() / (1 - labels.mean())))
    coefficients = np.zeros(len(scales))
    margins = np.full(len(labels), bias)
    for epoch in range(epochs):
        # Most coefficients stay zero, so inactive features are only revisited every eighth epoch.
        for feature in (
            np.flatnonzero(coefficients) if epoch % 8 else range(len(scales))
        ):
            rows = rows_by_feature[feature]
            scale = scales[feature]
            old_coef = coefficients[feature]
            probs = sigmoid(margins[rows])
            hessian = scale**2 * (probs @ (1 - probs))
            linear_term = hessian * old_coef + scale * (labels[rows] - probs).sum()
            newton_coef = (
                np.sign(linear_term) * max(abs(linear_term) - l1, 0) / (hessian + l2)
            )
            # A full Newton step overshoots where the loss is flat, so clip it to change each margin by at most 1.
            coefficients[feature] = min(
                max(newton_coef, old_coef - 1 / abs(scale)), old_coef + 1 / abs(scale)
            )
            margins[rows] += (coefficients[feature] - old_coef) * scale
        probs = sigmoid(margins)
        bias_step = float(
            np.clip((labels - probs).sum() / (probs @ (1 - probs) + 1e-9), -1, 1)
        )
        bias += bias_step
        margins += bias_step
    return coefficients, bias
