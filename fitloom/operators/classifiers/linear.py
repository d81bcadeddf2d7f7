"""Linear classifiers that minimise a mean loss plus an L2 penalty on standardised features.

Each objective is strictly convex, so the solution is unique and model size affects only the choice of solver. With
few weights, each scan also aggregates the Hessian, and Newton's method converges in about ten scans. With many, the
Hessian is approximated from recent gradients (L-BFGS; Nocedal, 1980).
"""

from __future__ import annotations

import logging
import warnings
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat

from fitloom.errors import ConvergenceWarning
from fitloom.operators.classifiers.gaussian import (
    class_moments,
    collect_class_moments,
    has_variance,
)
from fitloom.operators.classifiers.models import MAX_CLASSES, LinearModel
from fitloom.operators.matrices import packed

log = logging.getLogger(__name__)

MAX_HESSIAN_WEIGHTS = 512  # Limit on n_classes * (n_features + 1) for Newton's method.
LBFGS_HISTORY_SIZE = 30
TOLERANCE = 1e-3  # A fit converges once its loss is provably within this relative tolerance of the minimum.

# Yields the summed loss of a batch, then its gradient, then its Hessian, which is computed only if consumed.
LossFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator]


def logistic_regression(
    train: DataFrame,
    width: int,
    max_classes: int = MAX_CLASSES,
    penalty: float = 1e-4,
    max_scans: int = 1000,
) -> LinearModel:
    """Fit a multinomial logistic regression with intercepts. Warns if it does not converge within ``max_scans``."""
    return _fit(train, width, max_classes, penalty, max_scans, _cross_entropy)


def linear_svm(
    train: DataFrame,
    width: int,
    max_classes: int = MAX_CLASSES,
    penalty: float = 1e-4,
    max_scans: int = 1000,
) -> LinearModel:
    """Fit a linear support vector classifier. Warns if it does not converge within ``max_scans``.

    All classes are fitted jointly with the multiclass squared hinge loss (Weston and Watkins, 1999), which can also
    separate a class that lies between others.
    """
    return _fit(train, width, max_classes, penalty, max_scans, _squared_hinge)


def _fit(
    train: DataFrame,
    width: int,
    max_classes: int,
    penalty: float,
    max_scans: int,
    loss_fn: LossFunction,
) -> LinearModel:
    classes, counts, means, variances = collect_class_moments(
        class_moments(train), width, max_classes
    )
    shape = (len(counts), width + 1)
    n_weights = len(counts) * (width + 1)
    if len(counts) == 1:
        return LinearModel(classes, np.zeros(1), np.zeros((1, width)))
    global_mean = np.average(means, axis=0, weights=counts)
    total_var = np.average(
        variances + (means - global_mean) ** 2, axis=0, weights=counts
    )
    scales = np.where(has_variance(total_var, means), np.sqrt(total_var), 1.0)
    output_shapes = (
        [(), shape, (n_weights, n_weights)]
        if n_weights <= MAX_HESSIAN_WEIGHTS
        else [(), shape]
    )

    def objective(weights: np.ndarray) -> tuple:
        def evaluate_batch(batch: np.ndarray) -> Iterator:
            inputs = np.column_stack(
                [(batch[:, :-1] - global_mean) / scales, np.ones(len(batch))]
            )
            return islice(
                loss_fn(weights.reshape(shape), inputs, batch[:, -1].astype(np.intp)),
                len(output_shapes),
            )

        loss, gradient, *hessian = (
            total / blocks.n_rows for total in blocks.sum(evaluate_batch, output_shapes)
        )
        regularised_hessian = (
            hessian[0] + penalty * np.eye(n_weights) if hessian else None
        )
        return (
            loss + penalty * weights @ weights / 2,
            gradient.ravel() + penalty * weights,
            regularised_hessian,
        )

    label_index = array(classes.index(col("label")).cast("double"))
    encoded_df = train.select(
        concat(col("features").cast("array<double>"), label_index).alias("features")
    )
    with packed(encoded_df, width + 1) as blocks:
        solution = _minimise(
            objective, np.zeros(n_weights), penalty, max_scans
        ).reshape(shape)
    coefficients = solution[:, :-1] / scales
    return LinearModel(
        classes, solution[:, -1] - coefficients @ global_mean, coefficients
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple],
    weights: np.ndarray,
    penalty: float,
    max_scans: int,
) -> np.ndarray:
    """Minimise ``objective`` from the initial ``weights`` using Newton or L-BFGS with backtracking line search."""
    step = np.zeros_like(weights)
    best_loss = np.inf
    best_gradient = 0
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for n_scans in range(1, max_scans + 1):
        loss, gradient, hessian = objective(weights - step)
        if loss >= best_loss:
            step = step / 2
            continue
        if step @ (best_gradient - gradient) > 0:
            history.append((step, best_gradient - gradient))
        weights = weights - step
        best_loss = loss
        best_gradient = gradient
        # The L2 penalty makes the objective strongly convex, so the gradient norm bounds the optimality gap.
        if gradient @ gradient <= 2 * penalty * TOLERANCE * loss:
            log.info("the fit converged in %d scans", n_scans)
            return weights
        step = (
            _quasi_newton_step(gradient, history)
            if hessian is None
            else np.linalg.solve(hessian, gradient)
        )
    warnings.warn(
        f"the fit did not converge in {max_scans} scans",
        ConvergenceWarning,
        stacklevel=4,
    )
    return weights


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``gradient``, given past steps ``s`` and gradient differences ``y``."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    step, alphas = gradient.copy(), []
    for s, y in reversed(history):
        alphas.append(s @ step / (s @ y))
        step -= alphas[-1] * y
    s, y = history[-1]
    step *= s @ y / (y @ y)
    for (s, y), alpha in zip(history, reversed(alphas), strict=True):
        step += (alpha - y @ step / (s @ y)) * s
    return step


def _cross_entropy(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> Iterator:
    logits = weights @ inputs.T
    logits -= logits.max(axis=0)
    exp_logits = np.exp(logits)
    one_hot = labels == np.arange(len(weights))[:, None]
    probs = exp_logits / exp_logits.sum(axis=0)
    yield np.log(exp_logits.sum(axis=0)).sum() - logits[one_hot].sum()
    yield (probs - one_hot) @ inputs
    weighted_inputs = (probs[:, None] * inputs.T).reshape(weights.size, -1)
    hessian = -(weighted_inputs @ weighted_inputs.T).reshape(weights.shape * 2)
    class_indices = np.arange(len(weights))
    hessian[class_indices, :, class_indices] += (weighted_inputs @ inputs).reshape(
        *weights.shape, -1
    )
    yield hessian.reshape(weights.size, -1)


def _squared_hinge(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> Iterator:
    scores = weights @ inputs.T
    one_hot = labels == np.arange(len(weights))[:, None]
    margin_violations = (
        np.maximum(1 + scores - scores[labels, np.arange(len(labels))], 0) * ~one_hot
    )
    yield (margin_violations**2).sum()
    yield 2 * (margin_violations - one_hot * margin_violations.sum(axis=0)) @ inputs
    hessian = np.zeros(weights.shape * 2)
    for true_class in np.unique(labels):
        class_inputs = inputs[one_hot[true_class]]
        violates_margin = margin_violations[:, one_hot[true_class]] > 0
        for other_class in np.flatnonzero(violates_margin.any(axis=1)):
            block = (
                2
                * class_inputs[violates_margin[other_class]].T
                @ class_inputs[violates_margin[other_class]]
            )
            hessian[[true_class, other_class], :, [true_class, other_class]] += block
            hessian[[true_class, other_class], :, [other_class, true_class]] -= block
    yield hessian.reshape(weights.size, -1)
