"""A small convolutional text classifier (Kim, 2014) in NumPy.

Each word vector is the sum of the hashed embeddings of the word and its prefixes, so the model
generalizes across forms of the same word. Filters of several widths are convolved over the
vectors, max-pooled over the text, and fed to a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cupel.llm.words import Words

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8
BUCKETS = 2**19

# Byte lengths of the prefixes that have embeddings; None means the whole word.
_WORD_PREFIX_LENGTHS = (None, 4, 5, 6, 7)
_MAX_WIDTH = max(WIDTHS)
# Bucket 0 is reserved for end-of-text padding, and its embedding is always zero.
_PADDING = np.zeros((_MAX_WIDTH, len(_WORD_PREFIX_LENGTHS)), np.int32)
_WORDS_PER_CHUNK = 2**14
_BATCH_SIZE = 32
_EPOCHS = 4
_MIN_STEPS = 400
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.05
_COMMON_WORD_THRESHOLD = 100


@dataclass
class ConvNet:
    """Model weights. Narrower filters are zero-padded to the maximum filter width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each text encoded by :func:`to_buckets`."""
        pooled = np.array([self.strongest(text)[0] for text in texts], np.float64)
        return _sigmoid(
            (np.maximum(pooled + self.filter_bias, 0) * self.weights).sum(axis=1)
            + self.bias
        )

    def strongest(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Max-pool over the text, returning each filter's maximum activation and the word index where it starts."""
        filter_ids = np.arange(len(self.filter_bias))
        pooled = np.full(len(filter_ids), -np.inf, np.float32)
        positions = np.zeros(len(filter_ids), int)
        n_windows = max(len(text) - _MAX_WIDTH, 1)
        for start in range(0, n_windows, _WORDS_PER_CHUNK):
            count = min(_WORDS_PER_CHUNK, n_windows - start)
            vectors = sum(
                self.embeddings.take(ids, axis=0)
                for ids in text[start : start + count + _MAX_WIDTH].T
            )
            activations = (
                self.filters
                @ np.hstack(
                    [vectors[offset : offset + count] for offset in range(_MAX_WIDTH)]
                ).T
            )
            offset = activations.argmax(axis=1)
            positions = np.where(
                activations[filter_ids, offset] > pooled, start + offset, positions
            )
            pooled = np.maximum(pooled, activations[filter_ids, offset])
        return pooled, positions


def to_buckets(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as the embedding buckets of its words and their prefixes: one row per word, then padding."""
    words = Words.folded(texts)
    hashes = np.column_stack(
        [
            words.hashes(length) + np.uint64(i)
            for i, length in enumerate(_WORD_PREFIX_LENGTHS)
        ]
    )
    buckets = np.maximum(hashes & np.uint64(BUCKETS - 1), 1).astype(np.int32)
    return [
        np.vstack([buckets[start:stop], _PADDING])
        for start, stop in pairwise(words.bounds)
    ]


def train(texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0) -> ConvNet:
    """Fit all weights by backpropagating the logistic loss, using Adam for the layers and SGD for the embeddings.

    With fewer than two classes, training is skipped and the model always predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    filter_mask = (
        np.arange(_MAX_WIDTH * DIMENSIONS)
        < DIMENSIONS * np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
    )
    model = _initialize_model(texts, labels, filter_mask, rng)
    if len(set(labels.tolist())) < 2:
        model.weights[:] = 0
        return model

    params = [model.filters, model.filter_bias, model.weights, model.bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    n_steps = max(_EPOCHS * len(texts) // _BATCH_SIZE, _MIN_STEPS)
    for step in range(1, n_steps + 1):
        batch, lr_decay = rng.integers(len(texts), size=_BATCH_SIZE), 1 - step / (
            n_steps + 1
        )
        gradients, buckets, grad_vectors = backpropagate(
            model, [texts[row] for row in batch], labels[batch]
        )
        gradients[0] *= filter_mask
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= (
                lr_decay
                * _LEARNING_RATE
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
        np.subtract.at(
            model.embeddings,
            buckets,
            (lr_decay * _EMBEDDING_LEARNING_RATE * grad_vectors[..., None, :]).astype(
                np.float32
            ),
        )
        model.embeddings[0] = 0
    return model


def backpropagate(
    model: ConvNet, texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return mean-loss gradients for the four layer parameters, plus the pooled words' buckets and vector gradients."""
    positions = [model.strongest(text)[1] for text in texts]
    buckets = np.array(
        [
            text[pos[:, None] + np.arange(_MAX_WIDTH)]
            for text, pos in zip(texts, positions, strict=True)
        ]
    )
    windows = (
        model.embeddings[buckets].sum(axis=3).reshape(len(texts), *model.filters.shape)
    )
    pooled = np.maximum((windows * model.filters).sum(axis=2) + model.filter_bias, 0)
    grad_logits = (_sigmoid(pooled @ model.weights + model.bias) - labels) / len(texts)
    grad_conv = grad_logits[:, None] * model.weights * (pooled > 0)
    grad_filters = (grad_conv[..., None] * windows).sum(axis=0)
    grad_vectors = (grad_conv[..., None] * model.filters).reshape(
        *buckets.shape[:3], DIMENSIONS
    )
    return (
        [
            grad_filters,
            grad_conv.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ],
        buckets,
        grad_vectors,
    )


def _initialize_model(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    filter_mask: np.ndarray,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize the weights so that every second filter activates on words associated with label 1.

    Only max-pooled words receive a gradient. With random initialization, these rarely include the one predictive
    word in a long text, and the model overfits to rare words. The first embedding dimension is therefore set
    to the word's association with label 1, and the others to noise that is scaled down for rare words.
    """
    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    doc_freq_by_label = np.zeros((2, BUCKETS))
    for text, label in zip(texts, labels, strict=True):
        doc_freq_by_label[label, text] += 1
    doc_freq = doc_freq_by_label.sum(axis=0)
    association = np.maximum(
        _wilson_lower_bound(doc_freq_by_label[1], doc_freq) - prior, 0
    ) / (1 - prior)

    embeddings = rng.standard_normal((BUCKETS, DIMENSIONS), np.float32)
    embeddings *= 0.1 * (doc_freq / (doc_freq + _COMMON_WORD_THRESHOLD))[:, None]
    embeddings[:, 0] = association / max(association.max(), 0.1)
    embeddings[0] = 0
    warm_start = np.arange(len(filter_mask)) % 2 == 0
    filters = (
        rng.standard_normal(filter_mask.shape, np.float32)
        * np.where(warm_start, 0.02, 0.2)[:, None]
    )
    filters[warm_start, ::DIMENSIONS] += 1
    filter_bias = -rng.random(len(filters), np.float32) / 2 * warm_start
    params = (
        filters * filter_mask,
        filter_bias,
        np.where(warm_start, 0.2, 0.02),
        np.log([prior / (1 - prior)]),
    )
    return ConvNet(embeddings, *(param.astype(np.float32) for param in params))


def _wilson_lower_bound(
    successes: np.ndarray, trials: np.ndarray, z: float = 4
) -> np.ndarray:
    """Return the lower bound of the Wilson score interval, which is near zero for rare words."""
    margin = z * np.sqrt(
        successes * (trials - successes) / np.maximum(trials, 1) + z**2 / 4
    )
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
