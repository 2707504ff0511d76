"""Sparse multinomial logistic regression using follow-the-regularised-leader, with calibration.

Training uses FTRL-Proximal (McMahan et al., 2013) with L1 and L2 penalties; calibration uses
temperature scaling (Guo et al., 2017).
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from courseloom.operators.segments import segment_sums

_TEMPERATURES = np.geomspace(0.01, 100, 401)

# One training example: (feature indices, feature values, label).
Example = tuple[np.ndarray, np.ndarray, int]


class SparseRows(NamedTuple):
    """A sparse feature matrix in CSR format.

    `slots` holds each row's distinct feature indices, and `bounds` holds the row offsets.
    """

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of every row with each class's weight vector."""
        class_logits = [
            segment_sums(w[self.slots] * self.values, self.bounds) for w in weights
        ]
        return np.column_stack(class_logits)


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal with per-coordinate learning rate alpha / (beta + sqrt(sum(gradient**2)))."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        train_idx: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit weights of `shape` (classes, features) on the rows in `train_idx`, in that order."""
        spans = [(slice(*rows.bounds[row : row + 2]), labels[row]) for row in train_idx]
        examples = [
            (rows.slots[span], rows.values[span], label) for span, label in spans
        ]
        return self.fit_stream(lambda: examples, shape)

    def fit_stream(
        self, get_examples: Callable[[], Iterable[Example]], shape: tuple[int, int]
    ) -> np.ndarray:
        """Like `fit`, but stream one example at a time. `get_examples` is called once per epoch."""
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z = np.zeros(shape[::-1])
        sqrt_n = np.zeros(shape[::-1])
        for indices, values, label in (
            row for _ in range(self.epochs) for row in get_examples()
        ):
            old_z = z.take(indices, axis=0)
            old_sqrt_n = sqrt_n.take(indices, axis=0)
            weights = self._leader(old_z, old_sqrt_n)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[indices] = (
                old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
            )
        final_weights = np.empty(shape, np.float32)
        for label in range(len(final_weights)):
            final_weights[label] = self._leader(z[:, label], sqrt_n[:, label])
        return final_weights

    def _leader(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the weights minimising the cumulative regularised loss; zero where |z| <= l1."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + sqrt_n) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Targets use label smoothing of 1 / (n + 2) for n rows. Without it, perfectly classified data
    would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_classes = logits.shape[1]
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes
    shifted_logits = logits - logits.max(axis=1, keepdims=True)

    def compute_log_loss(temperature: float) -> float:
        scaled_logits = shifted_logits / temperature
        return (
            np.log(np.exp(scaled_logits).sum(axis=1)).sum()
            - (targets * scaled_logits).sum()
        )

    return float(min(_TEMPERATURES, key=compute_log_loss))
