"""The gap-weighted subsequence kernel (Lodhi et al., "Text Classification using String Kernels").

Two words are similar if they share three-character subsequences, which need not be contiguous. Each
skipped character multiplies a match's weight by `DECAY`, so inserting a letter weakens a word's
matches without removing any. Words are padded with start and end markers, and the kernel is
normalized so that a word's similarity to itself is 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import sizes_to_offsets, to_code_points

ORDER = 3
DECAY = 0.7

# Code 0 is reserved for unknown letters, and 1 and 2 for the start and end markers. Letters share
# codes when the alphabet is too large.
_FIRST_LETTER_CODE = 3
_MAX_SYMBOLS = 128

# Number of equal-length words processed per block.
_BLOCK_SIZE = 256


def _enumerate_subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of all subsequences of a word (one per column) and their weights."""
    positions = np.array(list(combinations(range(length), ORDER))).T
    return positions, (DECAY ** (positions[-1] - positions[0] - ORDER + 1)).astype(
        np.float32
    )


def _compute_kernel_norms(symbols: np.ndarray) -> np.ndarray:
    """Compute the norm sqrt(K(x, x)) of each column x using dynamic programming.

    `dp[i, j]` is the total weight of common subsequences ending at position i in one copy and j in
    the other. Each step propagates them across all gaps and extends them where characters match.
    """
    length = len(symbols)
    gap_sizes = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    gap_weights = np.tril(DECAY ** np.maximum(gap_sizes, 0), -1).astype(np.float32)
    dp = matches = (symbols[:, None] == symbols[None, :]).astype(np.float32)
    for _ in range(ORDER - 1):
        dp = matches * (
            gap_weights @ (gap_weights @ dp.reshape(length, -1)).reshape(dp.shape)
        )
    return np.sqrt(dp.sum(axis=(0, 1)))


class SubsequenceKernel:
    """Subsequence kernel over the alphabet of `words`. Input words must be short and non-empty."""

    def __init__(self, words: pa.Array):
        letters, counts = np.unique(to_code_points(words)[0], return_counts=True)
        codes = np.arange(len(letters)) % (_MAX_SYMBOLS - _FIRST_LETTER_CODE)
        self._symbols = np.zeros(int(letters.max(initial=0)) + 2, np.uint8)
        self._symbols[letters[np.argsort(-counts, kind="stable")]] = (
            _FIRST_LETTER_CODE + codes
        )
        self._size = min(_FIRST_LETTER_CODE + len(letters), _MAX_SYMBOLS)

    def _features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of (word indices, subsequence keys (one column per word), weights, norms)."""
        code_points, lengths = to_code_points(words)
        starts = sizes_to_offsets(lengths)[:-1]
        for length in np.unique(lengths):
            word_indices = np.flatnonzero(lengths == length)
            positions, weights = _enumerate_subsequences(length + 2)
            for rows in np.split(
                word_indices, range(_BLOCK_SIZE, len(word_indices), _BLOCK_SIZE)
            ):
                padded = np.empty((length + 2, len(rows)), np.int32)
                padded[0], padded[-1] = 1, 2
                padded[1:-1] = code_points[
                    np.add.outer(np.arange(length), starts[rows])
                ]
                norms = _compute_kernel_norms(padded)
                padded[1:-1] = self._symbols.take(padded[1:-1], mode="clip")
                keys = sum(
                    (padded * self._size**i)[pos] for i, pos in enumerate(positions)
                )
                yield rows, keys, weights, norms

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `words` and a small set of `landmarks`."""
        features = list(self._features(landmarks))
        vocabulary = np.unique(
            np.concatenate([keys.ravel() for _, keys, _, _ in features])
        )
        key_to_index = np.full(self._size**ORDER, len(vocabulary), np.int32)
        key_to_index[vocabulary] = np.arange(len(vocabulary))

        def to_dense(
            keys: np.ndarray, weights: np.ndarray, norms: np.ndarray
        ) -> np.ndarray:
            dense = np.zeros((len(norms), len(vocabulary) + 1), np.float32)
            flat_indices = key_to_index[keys] + np.arange(len(norms)) * dense.shape[1]
            np.add.at(
                dense.ravel(), flat_indices.ravel(), (weights[:, None] / norms).ravel()
            )
            return dense[:, :-1]

        basis = np.empty((len(landmarks), len(vocabulary)), np.float32)
        for rows, *block in features:
            basis[rows] = to_dense(*block)
        kernel = np.empty((len(words), len(landmarks)))
        for rows, *block in self._features(words):
            kernel[rows] = to_dense(*block) @ basis.T
        return kernel

    def combine(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Precompute a weight per subsequence so that `weighted_sums` needs no landmarks."""
        table = np.zeros(self._size**ORDER)
        for rows, keys, weights, norms in self._features(landmarks):
            np.add.at(
                table,
                keys.ravel(),
                np.outer(weights, coefficients[rows] / norms).ravel(),
            )
        return table.astype(np.float32)

    def weighted_sums(self, words: pa.Array, table: np.ndarray) -> np.ndarray:
        """Compute `matrix(words, landmarks) @ coefficients` using the table from `combine`."""
        sums = np.empty(len(words))
        for rows, keys, weights, norms in self._features(words):
            sums[rows] = weights @ table.take(keys) / norms
        return sums
