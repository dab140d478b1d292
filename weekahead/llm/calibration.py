"""Probability calibration of raw scores, using logistic regression on a bounded number of labelled rows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_PENALTY = 0.1


@dataclass(frozen=True)
class Calibration:
    """A logistic calibration model. ``coefficients`` holds one weight per input, followed by the intercept."""

    coefficients: tuple[float, ...]

    def __call__(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        logits = (
            sum(column * weight for column, weight in zip(inputs, self.coefficients))
            + self.coefficients[-1]
        )
        return (1 + np.tanh(logits / 2)) / 2

    def refit(self, inputs: Sequence[np.ndarray], labels: np.ndarray) -> "Calibration":
        """Refit with Newton's method. A small L2 penalty towards the current coefficients keeps the fit finite on separable data."""
        design_matrix = np.column_stack([*inputs, np.ones(len(labels))])
        weights = np.array(self.coefficients, float)
        penalty = _PENALTY * np.eye(design_matrix.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = Calibration(tuple(weights))(inputs)
            hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + penalty
            step = np.linalg.solve(
                hessian,
                design_matrix.T @ (labels - probs)
                - penalty @ (weights - self.coefficients),
            )
            weights += step / max(np.abs(step).max(), 1)
        return Calibration(tuple(weights.tolist()))
