"""The gap-weighted subsequence kernel of Lodhi et al., "Text Classification using String Kernels" (2002).

Similarity is measured by the three-symbol subsequences that two strings share. A subsequence's weight
decays with each skipped symbol, so insertions and deletions weaken a match without eliminating it.
Strings are padded with a boundary symbol at both ends, and the kernel is normalised to 1 for equal strings.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np

MAX_LETTERS = 18
DECAY = 0.6

# Symbol 0 is the string boundary and 1 to 26 are a-z. Other letters are hashed into the remaining symbols,
# which avoids collisions within each of Latin-1, Greek and Cyrillic.
_ALPHABET_SIZE = 64
_NUM_SUBSEQUENCES = _ALPHABET_SIZE**3
_BATCH_SIZE = 1024


def kernel_matrix(strings: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the kernel between each string and each landmark.

    Both inputs are NumPy arrays of strings with at most ``MAX_LETTERS`` letters each.
    """
    landmark_batches = list(_embed(landmarks))
    landmark_codes = np.unique(
        np.concatenate([codes.ravel() for _, codes, _ in landmark_batches])
    )
    # Subsequences that occur in no landmark map to a shared row of zeros.
    code_to_row = np.full(_NUM_SUBSEQUENCES, len(landmark_codes))
    code_to_row[landmark_codes] = np.arange(len(landmark_codes))
    weight_table = np.zeros((len(landmark_codes) + 1, len(landmarks)), np.float32)
    for indices, codes, weights in landmark_batches:
        np.add.at(weight_table, (code_to_row[codes], indices[:, None]), weights)

    matrix = np.empty((len(strings), len(landmarks)))
    for indices, codes, weights in _embed(strings):
        matrix[indices] = [
            string_weights @ weight_table[rows]
            for string_weights, rows in zip(weights, code_to_row[codes])
        ]
    return matrix


def fold(landmarks: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Precompute a weighted sum of landmark kernels as one weight per subsequence. See ``evaluate``."""
    weight_table = np.zeros(_NUM_SUBSEQUENCES)
    for indices, codes, weights in _embed(landmarks):
        np.add.at(weight_table, codes, weights * coefficients[indices, None])
    return weight_table.astype(np.float32)


def evaluate(strings: np.ndarray, weight_table: np.ndarray) -> np.ndarray:
    """Compute ``kernel_matrix(strings, landmarks) @ coefficients`` at a cost independent of the landmark count."""
    sums = np.empty(len(strings), np.float32)
    for indices, codes, weights in _embed(strings):
        sums[indices] = np.einsum("ij,ij->i", weight_table[codes], weights)
    return sums


def _embed(strings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indices, subsequence codes and subsequence weights for each batch of equal-length strings."""
    code_points = (
        strings.astype(f"U{MAX_LETTERS}").view(np.int32).reshape(-1, MAX_LETTERS)
    )
    lengths = np.count_nonzero(code_points, axis=1)
    for length in np.unique(lengths).tolist():
        positions, weights, decay = _subsequence_layout(length + 2)
        same_length_indices = np.flatnonzero(lengths == length)
        for indices in np.split(
            same_length_indices,
            range(_BATCH_SIZE, len(same_length_indices), _BATCH_SIZE),
        ):
            batch = code_points[indices, :length]
            is_ascii_lower = (batch >= ord("a")) & (batch <= ord("z"))
            symbols = np.pad(
                np.where(
                    is_ascii_lower,
                    batch - ord("a") + 1,
                    27 + batch % (_ALPHABET_SIZE - 27),
                ),
                ((0, 0), (1, 1)),
            )
            first, second, third = (symbols[:, position] for position in positions)
            yield indices, (
                first * _ALPHABET_SIZE + second
            ) * _ALPHABET_SIZE + third, weights / _norms(symbols, decay)[:, None]


@cache
def _subsequence_layout(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the subsequence positions, their weights and the pairwise decay matrix for ``size`` symbols."""
    positions = np.array(list(combinations(range(size), 3))).T
    gaps = np.arange(size) - np.arange(size)[:, None] - 1
    decay = np.triu(DECAY**gaps, 1).astype(np.float32)
    return (
        positions,
        decay[positions[0], positions[1]] * decay[positions[1], positions[2]],
        decay,
    )


def _norms(symbols: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """Compute the square root of each string's kernel with itself.

    The kernel sums, over all pairs of equal middle symbols, the product of the weighted matches before and after.
    """
    matches = (symbols[:, :, None] == symbols[:, None, :]).astype(np.float32)
    return np.sqrt(
        np.einsum(
            "nij,nij,nij->n",
            matches,
            decay.T @ matches @ decay,
            decay @ matches @ decay.T,
        )
    )
