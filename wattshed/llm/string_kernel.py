"""Gap-weighted subsequence kernel for short words, and its Nyström approximation.

Word similarity is based on shared subsequences, each penalised for the characters it skips
(Lodhi et al., "Text classification using string kernels", 2002), so the kernel tolerates insertions.
A word is a zero-padded row of ``WORD_WIDTH`` symbols in the range [1, ``BOUNDARY_SYMBOL``).
The kernel adds a boundary symbol at each end to distinguish a short word from a substring of a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from wattshed.llm.arrays import owners, concat_ranges, run_bounds

ALPHABET_SIZE = 57
BOUNDARY_SYMBOL = ALPHABET_SIZE - 1
WORD_WIDTH = 16
# Subsequence lengths included in the kernel.
ORDERS = 3, 4
FEATURES_PER_BATCH = 1 << 16
WORDS_PER_BATCH = 512
DENSE_CODES = 2048


class SubsequenceKernel:
    """Normalised sum of the subsequence kernels for each length in ``ORDERS``."""

    def __init__(self, decay: float) -> None:
        self._places, self._weights = {}, {}
        for length in range(3, WORD_WIDTH + 3):
            index_tuples = [
                indices
                for order in ORDERS
                for indices in combinations(range(length), order)
            ]
            self._weights[length] = np.float32(
                [
                    decay ** (indices[-1] - indices[0] + 1 - len(indices))
                    for indices in index_tuples
                ]
            )
            self._places[length] = np.zeros((length, len(index_tuples)), np.float32)
            for column, indices in enumerate(index_tuples):
                self._places[length][indices, column] = ALPHABET_SIZE ** np.arange(
                    len(indices)
                )
        gaps = np.arange(WORD_WIDTH + 2)[:, None] - np.arange(WORD_WIDTH + 2) - 1
        self._steps = np.where(gaps >= 0, decay ** np.abs(gaps), 0).astype(np.float32)

    def features(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, subsequence codes, code weights, word norms) for each batch of equal-length words."""
        lengths = np.count_nonzero(words, axis=1) + 2
        for length, weights in self._weights.items():
            word_indices, batch_size = np.flatnonzero(lengths == length), min(
                FEATURES_PER_BATCH // len(weights), WORDS_PER_BATCH
            )
            for rows in (
                word_indices[start : start + batch_size]
                for start in range(0, len(word_indices), batch_size)
            ):
                symbols = np.full((len(rows), length), BOUNDARY_SYMBOL, np.uint8)
                symbols[:, 1:-1] = words[rows, : length - 2]
                # Encode each subsequence as a base-ALPHABET_SIZE integer, which float32 represents exactly.
                codes = (symbols.astype(np.float32) @ self._places[length]).astype(
                    np.int64
                )
                yield rows, codes, weights, self._norms(symbols)

    def _norms(self, symbols: np.ndarray) -> np.ndarray:
        """Compute sqrt(K(w, w)) for each word w using the standard recurrence over subsequence lengths."""
        gap_weights = self._steps[: symbols.shape[1], : symbols.shape[1]]
        matches = (symbols[:, :, None] == symbols[:, None, :]).astype(np.float32)
        suffix_kernel = matches
        total = np.zeros_like(matches)
        for order in range(2, max(ORDERS) + 1):
            suffix_kernel = matches * (
                gap_weights @ suffix_kernel @ np.ascontiguousarray(gap_weights.T)
            )
            if order in ORDERS:
                total += suffix_kernel
        return np.sqrt(total.sum(axis=(1, 2)))


class Nystrom:
    """Feature map whose dot products approximate the kernel, built from each word's similarity to a few landmarks.

    See Williams and Seeger, "Using the Nyström method to speed up kernel machines", 2001.
    """

    def __init__(self, kernel: SubsequenceKernel, landmarks: np.ndarray) -> None:
        self.kernel, self.count = kernel, len(landmarks)
        batches = [
            (
                codes.ravel(),
                np.repeat(rows, len(weights)),
                (weights / norms[:, None]).ravel(),
            )
            for rows, codes, weights, norms in kernel.features(landmarks)
        ]
        codes, landmark_ids, values = (
            np.concatenate(arrays) for arrays in zip(*batches)
        )
        order = np.lexsort((landmark_ids, codes))
        run_starts = run_bounds(codes[order], landmark_ids[order])[:-1]
        codes, self._holders = codes[order[run_starts]], landmark_ids[order[run_starts]]
        self._values = np.add.reduceat(values[order], run_starts)
        self._lists = run_bounds(codes)
        self._codes = codes[self._lists[:-1]]
        # Use a dense matrix product for the subsequences shared by the most landmarks, and posting lists for the rest.
        self._lengths = np.append(np.diff(self._lists), 0)
        frequent_terms = np.argsort(-self._lengths[:-1], kind="stable")[:DENSE_CODES]
        self._dense_rows = np.full(len(self._lengths), len(frequent_terms))
        self._dense_rows[frequent_terms] = np.arange(len(frequent_terms))
        self._dense = np.zeros((len(frequent_terms) + 1, self.count), np.float32)
        self._dense[self._dense_rows[owners(self._lists)], self._holders] = self._values
        self._dense[-1] = self._lengths[frequent_terms] = 0

        eigenvalues, eigenvectors = np.linalg.eigh(self.likeness(landmarks))
        is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
        self._whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )

    def likeness(self, words: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the words and the landmarks."""
        result = np.zeros((len(words), self.count), np.float32)
        for rows, codes, weights, norms in self.kernel.features(words):
            terms = np.searchsorted(self._codes, codes.ravel())
            terms[self._codes.take(terms, mode="clip") != codes.ravel()] = -1
            word_indices = np.repeat(np.arange(len(rows)), len(weights))
            values = (weights / norms[:, None]).ravel()
            result[rows] = (
                _scatter_add(
                    word_indices,
                    self._dense_rows[terms],
                    values,
                    (len(rows), len(self._dense)),
                )
                @ self._dense
            )
            lengths = self._lengths[terms]
            postings = concat_ranges(self._lists[terms], lengths)
            products = np.repeat(values, lengths) * self._values[postings]
            result[rows] += _scatter_add(
                np.repeat(word_indices, lengths),
                self._holders[postings],
                products,
                (len(rows), self.count),
            )
        return result

    def coordinates(self, words: np.ndarray) -> np.ndarray:
        """Project the words into the approximate feature space."""
        return self.likeness(words) @ self._whitening

    def coefficients(self, direction: np.ndarray) -> np.ndarray:
        """Convert a feature-space direction to landmark coefficients."""
        return self._whitening @ direction

    def expand(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand landmark coefficients into subsequence (codes, weights) for scoring words without the landmarks."""
        weights = np.add.reduceat(
            coefficients[self._holders] * self._values, self._lists[:-1]
        )
        return self._codes, weights.astype(np.float32)


def _scatter_add(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(rows * shape[1] + columns, values, shape[0] * shape[1]).reshape(
        shape
    )
