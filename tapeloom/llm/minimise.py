"""L-BFGS solver for the small, smooth, convex loss functions used by the models in this package."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 40
_SUFFICIENT_DECREASE = 1e-4


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float,
    max_steps: int = 500,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the expected decrease in loss falls below ``tolerance``.

    ``loss_fn`` returns the loss and its gradient for a parameter vector.
    """
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (expected_decrease := -gradient @ step) >= tolerance:
            next_loss, next_gradient = loss_fn(params + step)
            if next_loss <= loss - _SUFFICIENT_DECREASE * expected_decrease:
                break
            step /= 4
        else:
            break
        history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
