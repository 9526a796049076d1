"""L-BFGS optimizer for the smooth convex loss functions of this package's small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_MIN_STEP_SIZE = 1e-10
_RELATIVE_TOLERANCE = 1e-6

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(objective: Objective, n_params: int, max_iter: int = 80) -> np.ndarray:
    """Run L-BFGS from zero and return the parameters. ``objective`` returns (loss, gradient)."""
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return params
        if loss - trial[0] <= _RELATIVE_TOLERANCE * loss:
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
