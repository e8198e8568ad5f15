"""A support vector machine with a subsequence kernel, using the Nystroem approximation.

See Williams and Seeger, "Using the Nystroem Method to Speed Up Kernel Machines" (2001), and for the solver
Keerthi and DeCoste, "A Modified Finite Newton Method for Fast Solution of Large Scale Linear SVMs" (2005).
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.string_kernel import evaluate, fold, kernel_matrix

_MINING_PASSES = 4
_NEGATIVES_PER_PASS = 1500
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class KernelSVM:
    """A fitted SVM: a weighted sum of landmark kernels, precomputed as one lookup table, plus a bias."""

    folded: np.ndarray
    bias: float

    def margins(self, strings: np.ndarray) -> np.ndarray:
        """Return decision values: about 1 or more for the positive class, and -1 or less for the negative class."""
        return evaluate(strings, self.folded) + np.float32(self.bias)


def fit_kernel_svm(
    positives: np.ndarray, negatives: np.ndarray, n_landmarks: int, cost: float
) -> KernelSVM:
    """Fit a binary classifier on two arrays of distinct strings, each sorted by descending importance.

    There may be many negatives, but few become support vectors, so training uses hard negative mining:
    fit on a subset, add the worst margin violators, and refit. At most half of the landmarks are
    positives, and the rest are the hardest negatives. If either class is empty, the model returns
    a margin of -1 for every string.
    """
    model = KernelSVM(fold(positives[:0], np.zeros(0)), -1.0)
    if not len(positives) or not len(negatives):
        return model
    positive_landmarks = positives[: n_landmarks // 2]
    similarity = evaluate(negatives, fold(positives, np.ones(len(positives))))
    hard_indices = np.argsort(-similarity)[:_NEGATIVES_PER_PASS]
    hard_indices = np.append(
        hard_indices,
        np.setdiff1d(np.arange(min(_NEGATIVES_PER_PASS, len(negatives))), hard_indices),
    )
    for _ in range(_MINING_PASSES):
        landmarks = np.append(
            positive_landmarks,
            negatives[hard_indices[: n_landmarks - len(positive_landmarks)]],
        )
        model = _fit(positives, negatives[hard_indices], landmarks, cost)
        margins = model.margins(negatives)
        violators = np.setdiff1d(np.flatnonzero(margins > -1), hard_indices)
        hard_indices = np.append(
            hard_indices,
            violators[np.argsort(-margins[violators])[:_NEGATIVES_PER_PASS]],
        )
        hard_indices = hard_indices[np.argsort(-margins[hard_indices])]
    return model


def _fit(
    positives: np.ndarray, negatives: np.ndarray, landmarks: np.ndarray, cost: float
) -> KernelSVM:
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    above_tolerance = eigenvalues > 1e-4
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel_matrix(np.append(positives, negatives), landmarks) @ whitening
    labels = np.append(np.ones(len(positives)), -np.ones(len(negatives)))
    weights = _minimise_squared_hinge(
        np.column_stack([features, np.ones(len(labels))]) * labels[:, None], cost
    )
    return KernelSVM(fold(landmarks, whitening @ weights[:-1]), float(weights[-1]))


def _minimise_squared_hinge(signed_features: np.ndarray, cost: float) -> np.ndarray:
    """Run Newton's method on the examples that violate the margin. ``signed_features`` is features times labels."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost * np.square(np.maximum(1 - signed_features @ weights, 0)).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        active = signed_features[signed_features @ weights < 1]
        step = (
            np.linalg.solve(
                active.T @ active + np.eye(len(weights)) / cost, active.sum(axis=0)
            )
            - weights
        )
        if np.abs(step).max() < 1e-4:
            break
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
    return weights
