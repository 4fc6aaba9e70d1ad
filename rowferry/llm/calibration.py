"""Convert a classifier's raw scores to calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWTON_STEPS = 50
_RIDGE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration of raw scores, as in Platt scaling."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit to 0/1 labels, with a small L2 penalty to keep weights finite on separable data."""
        mean, std = scores.mean(), scores.std() or 1.0
        features = np.column_stack([(scores - mean) / std, np.ones(len(scores))])
        weights = np.zeros(2)

        def loss(coefs: np.ndarray) -> float:
            logits = features @ coefs
            return (
                np.logaddexp(0, logits) - labels * logits
            ).sum() + _RIDGE * coefs @ coefs / 2

        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ weights)
            gradient = features.T @ (probs - labels) + _RIDGE * weights
            hessian = (features.T * probs * (1 - probs)) @ features + _RIDGE * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            while np.abs(step).max() > 1e-9 and loss(weights - step) > loss(weights):
                step /= 2
            if np.abs(step).max() <= 1e-9:
                break
            weights -= step
        slope = weights[0] / std
        return cls(float(slope), float(weights[1] - slope * mean))

    def of_array(self, scores: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities for an array of raw scores."""
        return sigmoid(self.slope * scores + self.intercept)

    def of_column(self, score: Column) -> Column:
        """Return calibrated probabilities for a column of raw scores."""
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))
