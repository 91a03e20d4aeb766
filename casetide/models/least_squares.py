"""Vectorized nonlinear least squares for a batch of small, independent problems."""

from collections.abc import Callable

import numpy as np
from numpy.typing import ArrayLike

_FINITE_DIFFERENCE_STEP = 1e-6


def minimise(
    residual_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    iterations: int,
    lower: ArrayLike = -np.inf,
    upper: ArrayLike = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Run bounded Levenberg-Marquardt and return the fitted parameters and their residuals.

    ``initial_params`` has one row per problem. ``residual_fn`` maps an array of shape
    (problem, candidate, parameter) to (problem, candidate, observation). No parameter changes by
    more than 1 per iteration.
    """
    identity = np.eye(initial_params.shape[1])
    params = initial_params[:, None]
    residuals = residual_fn(params)
    damping = np.ones((len(initial_params), 1, 1))
    for _ in range(iterations):
        jacobian_t = (
            residual_fn(params + _FINITE_DIFFERENCE_STEP * identity) - residuals
        ) / _FINITE_DIFFERENCE_STEP
        neg_gradient = -residuals @ jacobian_t.mT
        is_free = np.where(neg_gradient > 0, params < upper, params > lower)
        jacobian_t *= is_free.mT
        step = np.linalg.solve(
            jacobian_t @ jacobian_t.mT + damping * identity, (neg_gradient * is_free).mT
        ).mT
        new_params = np.clip(
            params + step / np.maximum(np.abs(step).max(axis=-1, keepdims=True), 1),
            lower,
            upper,
        )
        new_residuals = residual_fn(new_params)
        improved = (new_residuals**2).sum(axis=-1, keepdims=True) < (
            residuals**2
        ).sum(axis=-1, keepdims=True)
        params = np.where(improved, new_params, params)
        residuals = np.where(improved, new_residuals, residuals)
        damping *= np.where(improved, 1 / 3, 10)
    return params[:, 0], residuals[:, 0]
