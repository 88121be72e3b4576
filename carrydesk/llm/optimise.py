"""A BFGS optimiser for smooth convex functions of a few dozen parameters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    objective: Objective,
    x0: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run BFGS with backtracking line search until the relative improvement is within `tolerance`.

    `objective` must return its value and gradient.
    """
    x, identity = x0, np.eye(len(x0))
    value, gradient = objective(x)
    inverse_hessian = identity
    for _ in range(max_iterations):
        step = -inverse_hessian @ gradient
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        improvement = value - trial[0]
        gradient_delta = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if (
            improvement <= tolerance * abs(value)
            or (curvature := step @ gradient_delta) <= 0
        ):
            break
        update = identity - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            update @ inverse_hessian @ update.T + np.outer(step, step) / curvature
        )
    return x
