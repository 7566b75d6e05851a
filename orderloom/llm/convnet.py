"""A small convolutional text classifier (based on Kim, 2014), implemented in NumPy.

A word's embedding is the sum of two hashed embeddings: one for the word and one for its stem (a
byte prefix shared by its inflected forms). Filters of several widths are convolved over the whole
text, their outputs are max-pooled, and a logistic layer maps the pooled features to a score.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    changes,
    flatten_to_bytes,
    hash_spans,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slices,
    unique_counts,
)
from orderloom.llm.words import PUNCTUATION_TRANSLATION, split_words

_STEM_BYTES = 4
_BLOCK_BYTES = 1 << 16
_WINDOW_BATCH_SIZE = 1 << 14
_LONG_TEXT_WORDS = 2048
_KEY_BITS = 44


@dataclass(frozen=True)
class Architecture:
    """Network and training hyperparameters. Model size depends only on these, not on the data."""

    slots: int = 1 << 17
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    steps: int = 600
    batch_size: int = 32
    seed: int = 0


class ConvNet:
    """Text CNN. Each embedding row is tagged with its feature hash, so collisions map to zeros."""

    def __init__(self, shape: Architecture):
        self.shape = shape
        self._random = np.random.default_rng(shape.seed)
        self.tags = np.full(shape.slots, -1)
        self.embeddings = np.zeros((shape.slots + 1, shape.dimensions), np.float32)
        self.kernels = [
            self._noise(size, shape.filters, shape.dimensions) for size in shape.widths
        ]
        self.thresholds = np.zeros(len(shape.widths) * shape.filters, np.float32)
        self.weights = np.full(len(self.thresholds), 0.1, np.float32)
        self.bias = np.zeros(1, np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, given as bytes."""
        scores = np.empty(len(texts))
        for block in slices(np.diff(flatten_to_bytes(texts)[1]) + 1, _BLOCK_BYTES):
            keys, offsets = _extract_features(texts[block])
            pooled = self._pool(*self._padded(self._rows(keys), offsets))
            scores[block] = self._chance(np.maximum(pooled - self.thresholds, 0))
        return scores

    def fit(self, texts: pa.Array, labels: np.ndarray) -> "ConvNet":
        """Train on texts labeled 0 or 1. If a class is missing, all texts get the same score."""
        classes = [np.flatnonzero(labels == label) for label in (0, 1)]
        self.bias[0] = np.log((len(classes[1]) + 1) / (len(classes[0]) + 2))
        if not all(map(len, classes)):
            return self
        blocks = list(slices(np.diff(flatten_to_bytes(texts)[1]) + 1, 8 * _BLOCK_BYTES))
        self._seed_embeddings(texts, labels, blocks)
        features = (_extract_features(texts[block]) for block in blocks)
        rows, sizes = zip(
            *((self._rows(keys), np.diff(offsets)) for keys, offsets in features)
        )
        rows = np.concatenate(rows, axis=1)
        sizes = np.concatenate(sizes)
        starts = sizes_to_offsets(sizes)
        # Downsample very long texts to bound the expected number of words per step.
        weights = 1 / np.maximum(sizes, _LONG_TEXT_WORDS)
        strata = [
            (indices, weights[indices] / weights[indices].sum()) for indices in classes
        ]

        dense_params = [*self.kernels, self.thresholds, self.weights, self.bias]
        optimizer = _Adam(dense_params)
        per_class = self.shape.batch_size // 2
        for step in range(self.shape.steps):
            batch = np.concatenate(
                [self._random.choice(idx, per_class, p=p) for idx, p in strata]
            )
            batch_rows = rows[:, concat_ranges(starts[batch], sizes[batch])]
            lr = 0.02 * (1 - step / self.shape.steps)
            padded = self._padded(batch_rows, sizes_to_offsets(sizes[batch]))
            optimizer.step(self._learn(*padded, labels[batch], lr), lr)
        return self

    def _seed_embeddings(
        self, texts: pa.Array, labels: np.ndarray, blocks: list[slice]
    ) -> None:
        """Assign each slot to its most predictive feature and initialize it from that score.

        Max pooling only updates the words with the highest activations, so random initialization
        needs far more labels. A feature's score measures how far the lower confidence bound on the
        positive rate of texts containing it exceeds the rate expected from text length alone.
        """
        block_counts = []
        for block in blocks:
            keys, offsets = _extract_features(texts[block])
            pairs, _ = unique_counts(
                (parent_indices(offsets) << _KEY_BITS | keys).ravel()
            )
            text_idx, key = np.divmod(pairs, 1 << _KEY_BITS)
            block_counts.append(unique_counts(2 * key + labels[block][text_idx]))
        packed, counts = map(np.concatenate, zip(*block_counts))
        keys, inverse = np.unique(packed // 2, return_inverse=True)
        total = np.bincount(inverse, counts)
        n_pos = np.bincount(inverse, counts * (packed % 2))
        base_rate = n_pos.sum() / (total.sum() + 1)
        lower_bound = (n_pos + 2 - 2 * np.sqrt(n_pos * (total - n_pos) / total + 1)) / (
            total + 4
        )
        feature_scores = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)

        order = np.lexsort((-total, -feature_scores, keys % self.shape.slots))
        selected = order[changes(keys[order] % self.shape.slots)]
        selected = selected[total[selected] > 1]
        slots = keys[selected] % self.shape.slots
        self.tags[slots] = keys[selected]
        self.embeddings[slots] = self._noise(len(slots), self.shape.dimensions)
        self.embeddings[slots, 0] = 4 * feature_scores[selected]
        for kernel in self.kernels:
            kernel[:, :, 0] += 1 / len(kernel)
        self.thresholds[:] = np.resize(
            np.linspace(0, 3, self.shape.filters), len(self.thresholds)
        )

    def _learn(self, rows, offsets, labels, lr: float) -> list[np.ndarray]:
        """Update the embeddings from one batch and return the gradients of the dense parameters."""
        embedded = self._embed(rows)
        conv_out = self._convolve(embedded)
        peaks = np.stack(
            [a + conv_out[:, a:b].argmax(axis=1) for a, b in pairwise(offsets)]
        )
        hidden = np.maximum(
            conv_out[np.arange(len(conv_out)), peaks] - self.thresholds, 0
        )
        errors = (self._chance(hidden) - labels) / len(labels)
        pooled_grad = errors[:, None] * self.weights * (hidden > 0)

        kernel_grads, n = [], len(self.kernels)
        for kernel, pos, grad in zip(
            self.kernels, np.hsplit(peaks, n), np.hsplit(pooled_grad, n)
        ):
            window = pos + np.arange(len(kernel))[:, None, None]
            kernel_grads.append(np.einsum("bf,wbfd->wfd", grad, embedded[window]))
            update = -50 * lr * grad[None, :, :, None] * kernel[:, None]
            for feature_rows in rows:
                np.add.at(
                    self.embeddings, feature_rows[window], update.astype(np.float32)
                )
        self.embeddings[-1] = 0
        return [
            *kernel_grads,
            -pooled_grad.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        slots = keys % self.shape.slots
        return np.where(self.tags[slots] == keys, slots, self.shape.slots).astype(
            np.int32
        )

    def _padded(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text so that it has at least one window and no window spans two texts."""
        pad = max(self.shape.widths)
        pad_at = np.repeat(offsets, pad)[:-1]
        return np.insert(rows, pad_at, self.shape.slots, 1), offsets + pad * np.arange(
            len(offsets)
        )

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(rows[0], axis=0) + self.embeddings.take(
            rows[1], axis=0
        )

    def _convolve(self, embedded: np.ndarray) -> np.ndarray:
        """Return each filter's output for the window starting at each position."""
        n_windows = len(embedded) - max(self.shape.widths) + 1
        conv_out = np.zeros(
            (len(self.kernels), self.shape.filters, n_windows), np.float32
        )
        for feature_map, kernel in zip(conv_out, self.kernels):
            for offset, weights in enumerate(kernel):
                feature_map += weights @ embedded[offset : offset + n_windows].T
        return conv_out.reshape(-1, n_windows)

    def _pool(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Max-pool each filter's output over each text, processing long texts in chunks."""
        pooled = np.full((len(offsets) - 1, len(self.thresholds)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WINDOW_BATCH_SIZE):
            chunk = rows[
                :, start : start + _WINDOW_BATCH_SIZE + max(self.shape.widths) - 1
            ]
            conv_out = self._convolve(self._embed(chunk))
            text_starts = np.clip(offsets - start, 0, conv_out.shape[1])
            text_idx = np.flatnonzero(np.diff(text_starts))
            chunk_max = np.maximum.reduceat(conv_out, text_starts[text_idx], axis=1)
            pooled[text_idx] = np.maximum(pooled[text_idx], chunk_max.T)
        return pooled

    def _chance(self, hidden: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (hidden.astype(float) @ self.weights + self.bias) / 2
        )

    def _noise(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, 0.1, shape).astype(np.float32)


class _Adam:
    def __init__(self, parameters: list[np.ndarray]):
        self._state = [(param, *np.zeros((2, *param.shape))) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], lr: float) -> None:
        self._steps += 1
        lr *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes (one row for words, one for stems) and each text's word offsets."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    stems = ~hash_spans(words.data, words.starts, np.minimum(words.sizes, _STEM_BYTES))
    keys = mix64(np.stack([words.hashes(), stems])) >> np.uint64(64 - _KEY_BITS)
    return keys.view(np.int64), words.offsets
