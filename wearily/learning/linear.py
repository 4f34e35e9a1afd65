"""Linear fatigue models with L2 regularisation and either squared or Huber loss.

Each pass over the examples aggregates the loss, gradient and Hessian. Only the resulting small
linear system is solved on the driver.
"""

import logging
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wearily.learning.passes import Batches, sum_over_tasks
from wearily.models.network import DenseNetwork

log = logging.getLogger(__name__)

# Each pass of the Huber fit tries one step per factor and keeps the best; see _ObjectiveState.step.
DAMPING_FACTORS = (1e-9, 0.05, 0.3, 1.0)


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model and its training summary."""

    intercept: float
    weights: tuple[float, ...]
    n_examples: int
    passes: int
    converged: bool

    @property
    def network(self) -> DenseNetwork:
        """The equivalent ``DenseNetwork``, for prediction."""
        return DenseNetwork.linear(self.weights, self.intercept)


class _ObjectiveState(NamedTuple):
    """The objective and its halved derivatives at a coefficient vector (intercept first)."""

    coefficients: np.ndarray
    n_examples: int
    objective: float
    downhill: np.ndarray
    curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the coefficient update: a Newton step for ``damping`` 0, or for 1 an iteratively
        reweighted least squares (IRLS) step, which is slower but never overshoots."""
        hessian = self.curvature + damping * self.outlier_curvature
        scale = 1 / np.sqrt(np.diag(hessian))
        return scale * np.linalg.solve(
            hessian * np.outer(scale, scale), scale * self.downhill
        )


def fit_ridge(
    examples: DataFrame, n_features: int, penalty: float = 0.1
) -> LinearFit | None:
    """Minimise the mean squared error plus ``penalty`` times the squared weights, in one pass.

    The intercept isn't penalised. Returns None if there are no examples.
    """
    states = _evaluate_objective(examples, [np.zeros(n_features + 1)], penalty, inf)
    return (
        _build_linear_fit(states[0], states[0].step(0), passes=1, converged=True)
        if states
        else None
    )


def fit_huber(
    examples: DataFrame,
    n_features: int,
    penalty: float = 0.1,
    delta: float = 3.0,
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> LinearFit | None:
    """Fit like ``fit_ridge``, but with Huber loss, which is linear for residuals beyond ``delta``.

    The fit starts from the ridge solution and converges when no coefficient would change by more
    than ``tolerance``. ``examples`` is scanned once per pass.
    """
    initial_fit = fit_ridge(examples, n_features, penalty)
    if initial_fit is None:
        return None
    candidates = [np.array([initial_fit.intercept, *initial_fit.weights])]
    passes = initial_fit.passes
    while True:
        best = min(
            _evaluate_objective(examples, candidates, penalty, delta),
            key=lambda s: s.objective,
        )
        passes += 1
        steps = [best.step(damping) for damping in DAMPING_FACTORS]
        # Exclude the least damped step from this check: it amplifies noise where the loss is flat.
        if np.abs(steps[1:]).max() <= tolerance:
            return _build_linear_fit(best, steps[1], passes, converged=True)
        if passes >= max_passes:
            log.warning("the robust fit has not converged after %d passes", passes)
            return _build_linear_fit(best, steps[-1], passes, converged=False)
        candidates = [best.coefficients + step for step in steps]


def _build_linear_fit(
    state: _ObjectiveState, step: np.ndarray, passes: int, converged: bool
) -> LinearFit:
    intercept, *weights = (state.coefficients + step).tolist()
    return LinearFit(intercept, tuple(weights), state.n_examples, passes, converged)


def _evaluate_objective(
    examples: DataFrame, candidates: list[np.ndarray], penalty: float, delta: float
) -> list[_ObjectiveState]:
    """Evaluate all candidate coefficient vectors in one pass. Empty input gives an empty list."""

    def compute_batch_sums(batches: Batches):
        for inputs, labels in batches:
            design = np.column_stack([np.ones(len(labels)), inputs])
            candidate_sums = [
                _loss_sums(design, labels - design @ c, delta) for c in candidates
            ]
            yield len(labels), *map(np.array, zip(*candidate_sums))

    k, n_coefs = np.shape(candidates)
    shapes = [(), (k,), (k, n_coefs), (k, n_coefs, n_coefs), (k, n_coefs, n_coefs)]
    count, *totals = sum_over_tasks(examples, compute_batch_sums, shapes)
    if not count:
        return []
    if not all(np.isfinite(total).all() for total in totals):
        raise ValueError("the examples hold values too large to fit a linear model")
    l2 = np.array([0.0] + [penalty] * (n_coefs - 1))
    return [
        _ObjectiveState(
            c,
            int(count),
            loss + l2 @ c**2,
            neg_grad - l2 * c,
            inlier_hess + np.diag(l2),
            outlier_hess,
        )
        for c, loss, neg_grad, inlier_hess, outlier_hess in zip(
            candidates, *(total / count for total in totals)
        )
    ]


def _loss_sums(design: np.ndarray, residuals: np.ndarray, delta: float) -> tuple:
    """Return a batch's loss, negative gradient, inlier Hessian and IRLS outlier Hessian."""
    clipped = np.clip(residuals, -delta, delta)
    is_outlier = residuals != clipped
    inliers = design[~is_outlier]
    outliers = (
        design[is_outlier]
        * np.sqrt(clipped[is_outlier] / residuals[is_outlier])[:, None]
    )
    return (
        clipped @ (2 * residuals - clipped),
        clipped @ design,
        inliers.T @ inliers,
        outliers.T @ outliers,
    )
