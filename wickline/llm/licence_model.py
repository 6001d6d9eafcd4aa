"""A paragraph classifier for licence families: multinomial logistic regression on sparse word n-grams."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.blocks import offsets_to_parent_indices, concat_ranges
from wickline.llm.words import (
    LOWER_CASE,
    Words,
    build_byte_mask,
    flatten,
    hash_ngrams,
    numbered,
)

UNKNOWN = "unknown"

_TOKEN_BYTES = build_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_NGRAM_SIZES = (1, 2, 3)
_DAMPING = 32.0
_EPOCHS = 6
_BATCH_ROWS = 32
_LEARNING_RATE = 2.0
_PENALTY = 1e-6
_NUM_FOLDS = 4
_TEMPERATURES = np.geomspace(0.25, 4, 17)
_UNKNOWN_OFFSETS = np.linspace(-4, 4, 17)


class TrainingExample(NamedTuple):
    """A labelled paragraph. Examples with the same ``wording`` share a cross-validation fold."""

    paragraph: str
    family: str
    wording: str


def tokenize_paragraphs(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split each paragraph into lower-cased alphanumeric tokens."""
    return Words.find(LOWER_CASE.take(data), offsets, _TOKEN_BYTES)


def _hash_ngrams(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every word n-gram."""
    hashes = tokens.hashes()
    windows = {width: tokens.windows(width) for width in _NGRAM_SIZES}
    return (
        np.concatenate(
            [offsets_to_parent_indices(offsets) for _, offsets in windows.values()]
        ),
        np.concatenate(
            [
                hash_ngrams(hashes, width)[starts]
                for width, (starts, _) in windows.items()
            ]
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class _Features:
    """A CSR-style sparse matrix: row ``i`` has the same value in each of ``columns[bounds[i]:bounds[i + 1]]``."""

    columns: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: Words, vocabulary: np.ndarray) -> "_Features":
        paragraph_ids, ngram_hashes = _hash_ngrams(tokens)
        vocab_ids = (
            pc.index_in(pa.array(ngram_hashes), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        known = np.flatnonzero(vocab_ids >= 0)
        rows, columns = np.divmod(
            np.unique(paragraph_ids[known] * len(vocabulary) + vocab_ids[known]),
            len(vocabulary),
        )
        return cls(columns, np.searchsorted(rows, np.arange(len(tokens.bounds))))

    @property
    def values(self) -> np.ndarray:
        """Damped L2 normalization factor per row. Damping keeps one known word from scoring like a full notice."""
        return (np.diff(self.bounds) + _DAMPING) ** -0.5

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = np.zeros((len(self.bounds) - 1, weights.shape[1]))
        non_empty = np.diff(self.bounds) > 0
        products[non_empty] = np.add.reduceat(
            weights[self.columns], self.bounds[:-1][non_empty]
        )
        return products * self.values[:, None]

    def dense(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-zero columns of ``rows`` and the dense submatrix of those rows and columns."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        active_cols, inverse = np.unique(
            self.columns[concat_ranges(self.bounds[rows], lengths)], return_inverse=True
        )
        matrix = np.zeros((len(rows), len(active_cols)))
        matrix[np.repeat(np.arange(len(rows)), lengths), inverse] = np.repeat(
            self.values[rows], lengths
        )
        return active_cols, matrix


@dataclass(frozen=True)
class ParagraphClassifier:
    """A fitted classifier. Class 0 is ``UNKNOWN``, and ``weights`` has one row per n-gram hash in ``vocabulary``."""

    classes: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    unseen_wording_accuracy: float

    def probabilities(self, tokens: Words) -> np.ndarray:
        """Return the class probabilities for each paragraph."""
        return _softmax(
            _Features.of(tokens, self.vocabulary).times(self.weights) + self.biases
        )


def _fit_adagrad(
    features: _Features,
    targets: np.ndarray,
    train_rows: np.ndarray,
    vocab_size: int,
    rng: np.random.RandomState,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases on ``train_rows`` by minimizing L2-regularized cross-entropy with AdaGrad.

    The biases are trained as the last row of the weight matrix.
    """
    weights = np.zeros((vocab_size + 1, targets.shape[1]))
    grad_sq_sum = np.full((vocab_size + 1, targets.shape[1]), 1e-6)
    for _ in range(_EPOCHS):
        for batch in np.array_split(
            rng.permutation(train_rows), -(-len(train_rows) // _BATCH_ROWS)
        ):
            active_cols, matrix = features.dense(batch)
            active_cols = np.append(active_cols, vocab_size)
            matrix = np.column_stack((matrix, np.ones(len(batch))))
            errors = _softmax(matrix @ weights[active_cols]) - targets[batch]
            gradient = matrix.T @ errors / len(batch) + _PENALTY * weights[active_cols]
            grad_sq_sum[active_cols] += gradient**2
            weights[active_cols] -= (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_cols])
            )
    return weights[:-1], weights[-1]


def _fit_calibration(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search the temperature and unknown-class logit offset that minimize log loss on ``targets``."""
    unknown_mask = np.arange(logits.shape[1]) == 0

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        return -np.log(_softmax(logits / params[0] + params[1])[targets] + 1e-12).mean()

    return min(
        product(_TEMPERATURES, np.outer(_UNKNOWN_OFFSETS, unknown_mask)), key=log_loss
    )


def fit_classifier(
    examples: Sequence[TrainingExample], phrases: Sequence[str], seed: int = 0
) -> ParagraphClassifier:
    """Train on all examples and calibrate on out-of-fold predictions, with folds grouped by wording.

    The features are the n-grams of one to three words that occur in ``phrases``. Out-of-vocabulary text is ignored,
    so a notice can be detected in a paragraph of any length.
    """
    paragraphs, labels, wordings = zip(*examples)
    classes = (UNKNOWN, *sorted(set(labels) - {UNKNOWN}))
    rng = np.random.RandomState(seed)
    targets = np.array(labels)[:, None] == np.array(classes)
    vocabulary = np.unique(
        _hash_ngrams(tokenize_paragraphs(*flatten(pa.array(phrases))))[1]
    )
    features = _Features.of(
        tokenize_paragraphs(*flatten(pa.array(paragraphs))), vocabulary
    )

    folds = numbered(pa.array(wordings))[0] % _NUM_FOLDS
    held_out_logits = np.zeros(targets.shape)
    for fold in range(_NUM_FOLDS):
        weights, biases = _fit_adagrad(
            features, targets, np.flatnonzero(folds != fold), len(vocabulary), rng
        )
        held_out_logits[folds == fold] = (features.times(weights) + biases)[
            folds == fold
        ]
    temperature, offsets = _fit_calibration(held_out_logits, targets)
    accuracy = np.mean(
        (held_out_logits / temperature + offsets).argmax(axis=1)
        == targets.argmax(axis=1)
    )
    weights, biases = _fit_adagrad(
        features, targets, np.arange(len(targets)), len(vocabulary), rng
    )
    return ParagraphClassifier(
        classes,
        vocabulary,
        weights / temperature,
        biases / temperature + offsets,
        accuracy,
    )
