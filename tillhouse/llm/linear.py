"""Logistic regression on sparse word features, for training samples of bounded size."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import Tokens, lookup_indices, compute_rolling_hashes

_TERM_PATTERN = re.compile(r"[^\W_]+")
_TRAINING_STEPS = 300


def hash_word_ngrams(
    texts: pa.Array, max_ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each n-gram of up to `max_ngram_size` words.

    Case and punctuation are ignored.
    """
    terms = Tokens.words(texts).refined(
        lambda word: _TERM_PATTERN.findall(word.casefold())
    )
    term_hashes = terms.hashes()
    text_indices, ngram_hashes = [], []
    for width in range(1, max_ngram_size + 1):
        window_text_indices, starts = terms.windows(width)
        text_indices.append(window_text_indices)
        ngram_hashes.append(compute_rolling_hashes(term_hashes, width)[starts])
    return np.concatenate(text_indices), np.concatenate(ngram_hashes)


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse feature matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def presence(
        cls,
        row_indices: np.ndarray,
        ngram_hashes: np.ndarray,
        n_rows: int,
        vocabulary: np.ndarray,
    ) -> SparseFeatures:
        """Build binary features indicating which `vocabulary` n-grams occur in each example."""
        columns = lookup_indices(vocabulary, ngram_hashes)
        flat_indices = np.unique(
            row_indices[columns >= 0] * len(vocabulary) + columns[columns >= 0]
        )
        return cls(
            *np.divmod(flat_indices, len(vocabulary)),
            np.ones(len(flat_indices)),
            (n_rows, len(vocabulary)),
        )

    @classmethod
    def of_column(cls, values: np.ndarray) -> SparseFeatures:
        return cls(
            np.arange(len(values)), np.zeros(len(values), int), values, (len(values), 1)
        )

    def beside(self, other: SparseFeatures) -> SparseFeatures:
        return SparseFeatures(
            np.concatenate([self.rows, other.rows]),
            np.concatenate([self.columns, other.columns + self.shape[1]]),
            np.concatenate([self.values, other.values]),
            (self.shape[0], self.shape[1] + other.shape[1]),
        )

    def transposed(self) -> SparseFeatures:
        return SparseFeatures(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.shape[0], dense.shape[1]), order="F")
        for column_index in np.flatnonzero(dense.any(axis=0)):
            terms = self.values * dense[:, column_index].take(self.columns)
            product[:, column_index] = np.bincount(self.rows, terms, self.shape[0])
        return product


@dataclass(frozen=True)
class LogisticModel:
    """Multinomial logistic regression with a weight per feature and class, and a bias per class."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        labels: np.ndarray,
        n_classes: int,
        l1: float = 0,
        l2: float = 0.1,
    ) -> LogisticModel:
        """Minimise the regularised log loss using accelerated proximal gradient descent.

        Labels are class indices; examples labelled -1 are excluded. Per-weight step sizes come from
        a curvature bound, so there is no learning rate to tune and training is deterministic.
        """
        is_labelled = labels >= 0
        one_hot_labels = (np.arange(n_classes)[:, None] == labels).T
        design = features.beside(SparseFeatures.of_column(np.ones(len(labels))))
        abs_values = np.abs(design.values) * is_labelled[design.rows]
        row_norms = np.bincount(design.rows, abs_values, len(labels))
        curvature = np.bincount(
            design.columns, abs_values * row_norms[design.rows], design.shape[1]
        )
        step_size = 1 / (curvature[:, None] / 2 + l2)
        shrinkage = step_size * l1
        shrinkage[-1] = 0

        weights = lookahead = np.zeros((design.shape[1], n_classes))
        for iteration in range(_TRAINING_STEPS):
            # Softmax is shift-invariant, so the matrix product can be skipped for the first class.
            errors = (
                softmax(design @ (lookahead - lookahead[:, :1])) - one_hot_labels
            )[:, 1:] * is_labelled[:, None]
            gradients = design.transposed() @ errors
            updated = lookahead - step_size * (
                np.column_stack([-gradients.sum(axis=1), gradients]) + l2 * lookahead
            )
            updated -= np.clip(updated, -shrinkage, shrinkage)
            weights, lookahead = updated, updated + iteration / (iteration + 3) * (
                updated - weights
            )
        return cls(weights[:-1], weights[-1])

    def logits(self, features: SparseFeatures) -> np.ndarray:
        return features @ self.weights + self.bias

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return softmax(self.logits(features))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
