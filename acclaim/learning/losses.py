"""Loss functions of the signed margin, which is positive for correct predictions.

Each returns the loss and its first and second derivatives.
"""

from collections.abc import Callable

import numpy as np

Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray]
Loss = Callable[[np.ndarray], Derivatives]


def logistic(margin: np.ndarray) -> Derivatives:
    """Compute the logistic loss (sigmoid cross-entropy)."""
    loss = np.logaddexp(0, -margin)
    error_probability = np.exp(-margin - loss)
    return loss, -error_probability, error_probability * np.exp(-loss)


def squared_hinge(margin: np.ndarray) -> Derivatives:
    """Compute the squared hinge loss, max(1 - margin, 0)^2."""
    slack = np.maximum(1 - margin, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def smooth_hinge(margin: np.ndarray, width: float) -> Derivatives:
    """Compute a smoothed hinge loss, which exceeds the hinge loss by at most `width / 2`."""
    slack = 1 - margin
    smooth_abs = np.hypot(slack, width)
    return (
        (slack + smooth_abs) / 2,
        -(1 + slack / smooth_abs) / 2,
        width**2 / (2 * smooth_abs**3),
    )
