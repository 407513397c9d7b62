"""A convolutional text classifier (Kim, EMNLP 2014) over hashed word embeddings, in NumPy."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from calibrant.llm.words import (
    PREFIX_BYTE_MASKS,
    NOT_ALPHANUMERIC,
    Words,
    mix64,
    counts_to_offsets,
)

BUCKET_BITS = 18
# A word's vector is the sum of its whole-word and prefix embeddings, so inflected forms share parameters.
STEM_BYTES = (4, 5, 7)
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# Each text is right-padded with bucket 0, whose embedding stays zero, so that no filter spans two texts.
PADDING = max(FILTER_WIDTHS)
# Number of positions scored at a time, regardless of text length.
BLOCK = 2**14


@dataclass(frozen=True)
class Encoded:
    """Texts packed into one sequence: ``buckets[feature, position]`` and the start offset of each text."""

    buckets: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Encoded":
        words = Words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
        lengths = words.ends - words.starts
        prefixes = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=1)[
            words.starts
        ]
        offsets = counts_to_offsets(words.counts + PADDING)
        buckets = np.zeros((1 + len(STEM_BYTES), offsets[-1]), np.int32)
        positions = np.arange(len(lengths)) + PADDING * words.owners
        buckets[0, positions] = words.hashes >> 64 - BUCKET_BITS
        for row, size in zip(buckets[1:], STEM_BYTES):
            row[positions] = (
                mix64(prefixes & PREFIX_BYTE_MASKS[size]) >> 64 - BUCKET_BITS
            ) * (lengths >= size)
        return Encoded(buckets, offsets)

    @staticmethod
    def join(texts: list[np.ndarray]) -> "Encoded":
        return Encoded(
            np.concatenate(texts, axis=1),
            counts_to_offsets(np.array([text.shape[1] for text in texts])),
        )

    def each_text(self) -> list[np.ndarray]:
        return np.split(self.buckets, self.offsets[1:-1], axis=1)


@dataclass
class ConvNet:
    """A text CNN: embeddings, filters of several widths, global max pooling, ReLU and a sigmoid output.

    ``taps[k]`` holds the weights at window offset ``k`` for the filters wider than ``k``, which are ordered last.
    """

    embeddings: np.ndarray
    taps: list[np.ndarray]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Encoded) -> np.ndarray:
        pooled = np.full(
            (len(texts.offsets) - 1, len(self.weights)), -np.inf, self.embeddings.dtype
        )
        for start in range(0, texts.offsets[-1], BLOCK):
            offsets = texts.offsets - start
            conv_out = self._convolve(
                texts.buckets[:, start : start + BLOCK + PADDING], offsets[1:]
            )[1][:, :BLOCK]
            text_indexes = np.flatnonzero((offsets[1:] > 0) & (offsets[:-1] < BLOCK))
            block_max = np.maximum.reduceat(
                conv_out, np.maximum(offsets[text_indexes], 0), axis=1
            ).T
            pooled[text_indexes] = np.maximum(pooled[text_indexes], block_max)
        return self._classify(pooled)[1]

    def gradients(
        self, texts: Encoded, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the active embedding rows and the mean log loss gradients for them and for ``dense_parameters``."""
        vectors, conv_out = self._convolve(texts.buckets, texts.offsets[1:])
        max_positions = np.array(
            [
                start + conv_out[:, start:end].argmax(axis=1)
                for start, end in pairwise(texts.offsets)
            ]
        )
        hidden, probabilities = self._classify(
            conv_out[np.arange(len(conv_out)), max_positions]
        )
        d_logit = (probabilities - labels) / len(labels)
        d_pooled = np.outer(d_logit, self.weights) * (hidden > 0)

        d_taps, rows, d_rows = [], [], []
        for shift, tap in enumerate(self.taps):
            positions = max_positions[:, -len(tap) :] + shift
            d_conv = d_pooled[:, -len(tap) :, None]
            d_taps.append((vectors[positions] * d_conv).sum(axis=0))
            rows.append(texts.buckets[:, positions.ravel()].ravel())
            d_rows.append(
                np.tile((d_conv * tap).reshape(-1, DIMENSIONS), (len(texts.buckets), 1))
            )
        active_rows, inverse = np.unique(np.concatenate(rows), return_inverse=True)
        d_embeddings = np.stack(
            [np.bincount(inverse, column) for column in np.concatenate(d_rows).T],
            axis=1,
        )
        d_dense = [
            *d_taps,
            d_pooled.sum(axis=0),
            d_logit @ hidden,
            d_logit.sum(keepdims=True),
        ]
        return active_rows[active_rows > 0], [d_embeddings[active_rows > 0], *d_dense]

    def dense_parameters(self) -> list[np.ndarray]:
        return [*self.taps, self.filter_bias, self.weights, self.bias]

    def _convolve(
        self, buckets: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding at each position and each filter's output for the window starting there."""
        vectors = self.embeddings.take(buckets[0], axis=0)
        for stems in buckets[1:]:
            vectors += self.embeddings.take(stems, axis=0)
        conv_out = self.taps[0] @ vectors.T
        for shift, tap in enumerate(self.taps[1:], start=1):
            conv_out[-len(tap) :, :-shift] += tap @ vectors[shift:].T
            # Mask windows that start in the padding and extend into the next text.
            invalid_starts = text_ends - shift
            conv_out[
                :,
                invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(vectors))],
            ] = -np.inf
        return vectors, conv_out

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = (hidden @ self.weights + self.bias).astype(np.float64)
        return hidden, np.exp(-np.logaddexp(0, -logits))


def train(
    texts: list[np.ndarray],
    labels: np.ndarray,
    steps: int = 400,
    batch_size: int = 32,
    seed: int = 0,
) -> ConvNet:
    """Train all layers with Adam on encoded texts and their binary (0 or 1) labels."""
    rng = np.random.default_rng(seed)
    net = _initialize_net(texts, labels, rng)
    parameters = [net.embeddings, *net.dense_parameters()]
    # The embeddings have enough capacity to overfit the training set, so they use a lower learning rate.
    learning_rates = [0.002] + [0.02] * (len(parameters) - 1)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1 if texts else 0):
        batch_indexes = rng.integers(len(texts), size=batch_size)
        rows, gradients = net.gradients(
            Encoded.join([texts[index] for index in batch_indexes]),
            labels[batch_indexes],
        )
        lr_scale = (1 - step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, gradient, m, v, lr in zip(
            parameters, gradients, first_moments, second_moments, learning_rates
        ):
            active = rows if param is net.embeddings else slice(None)
            m[active] += 0.1 * (gradient - m[active])
            v[active] += 0.01 * (gradient**2 - v[active])
            param[active] -= lr * lr_scale * m[active] / (np.sqrt(v[active]) + 1e-3)
    return net


def _initialize_net(
    texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    """Initialize the filters to detect words typical of the positive class (Li et al., EMNLP 2017).

    Max pooling backpropagates through only one window, and with random initialization that is rarely
    the window that determines a long text's label.
    """

    def sample_noise(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) / 50

    prior = (labels.sum() + 0.1) / (len(labels) + 1)
    doc_frequencies = np.zeros((2, 2**BUCKET_BITS))
    for text, label in zip(texts, labels):
        doc_frequencies[label, text.ravel()] += 1
    negative, positive = doc_frequencies
    embeddings = sample_noise(2**BUCKET_BITS, DIMENSIONS)
    # Score each word by its excess document frequency in the positive class, discounting one occurrence as chance.
    embeddings[:, 0] = np.maximum(
        positive - 1 - 2 * negative * prior / (1 - prior), 0
    ) / (positive + negative + 3)
    embeddings[0] = 0

    filter_counts = [
        FILTERS_PER_WIDTH * sum(width > shift for width in FILTER_WIDTHS)
        for shift in range(PADDING)
    ]
    taps = [sample_noise(count, DIMENSIONS) for count in filter_counts]
    taps[0][:, 0] += 1
    filter_bias = -rng.random(filter_counts[0], np.float32)
    return ConvNet(
        embeddings,
        taps,
        filter_bias,
        sample_noise(filter_counts[0]) + 0.2,
        np.float32([np.log(prior / (1 - prior))]),
    )
