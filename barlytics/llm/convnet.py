"""A convolutional text classifier in NumPy, after Kim, "Convolutional neural networks for sentence
classification" (2014).

Feature hashing replaces a vocabulary. Every word and each of its stems hashes to a trainable row of
one embedding matrix, and the word's vector is the sum of those rows. This generalises to
inflections and compounds, and two words rarely collide on more than one row. Filters of several
widths are convolved over the whole text, k-max pooling keeps each filter's top activations, and a
logistic output layer combines them. Keeping more than one activation distinguishes a single
ambiguous word from repeated evidence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barlytics.llm import arrays
from barlytics.llm.learning import Adam, sigmoid

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
POOL_TOP_K = 3
EMBEDDING_DIM = 8
STEM_BYTES = (5, 6, 7)
EMBEDDING_ROWS = 1 << 19

# Index just past the hashed rows. Its embedding stays zero and is used to pad between texts.
PADDING_ROW = EMBEDDING_ROWS

# The likelihood-ratio statistic at which a row's initial log-odds are shrunk by half.
_SHRINKAGE_STRENGTH = 12.0
_BATCH_SIZE = 32
_STEPS = 160
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 1.0
_WEIGHT_DECAY = 1e-4


def embedding_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return embedding indices for each word and its stems (one column per word), and text offsets.

    Each text is followed by padding, so that no filter spans two texts and no text is empty.
    """
    tokens = arrays.TokenizedTexts.of(texts, arrays.ALPHANUMERIC)
    stem_hashes = [
        tokens.stem_hashes(size) >> np.uint64(4 * size) for size in STEM_BYTES
    ]
    rows = np.stack([tokens.hashes(), *stem_hashes]).astype(np.int32) & (
        EMBEDDING_ROWS - 1
    )
    pad_width = POOL_TOP_K + max(KERNEL_WIDTHS) - 1
    padded = np.insert(
        rows, np.repeat(tokens.offsets[1:], pad_width), PADDING_ROW, axis=1
    )
    return padded, tokens.offsets + pad_width * np.arange(len(tokens.offsets))


@dataclass(frozen=True)
class Gradients:
    """Loss gradients: ``by_row`` for the embedding ``rows`` used, ``by_layer`` for the layers."""

    rows: np.ndarray
    by_row: np.ndarray
    by_layer: list[np.ndarray]


@dataclass(frozen=True)
class ConvNet:
    """The trained network. Its size is fixed by the constants above, at 17 MB."""

    embeddings: np.ndarray
    filters: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        logits = [np.zeros(0)]
        for chunk in arrays.slices(texts):
            rows, offsets = embedding_rows(texts[chunk])
            hidden, _ = self._pooled(self._vectors(rows), offsets)
            logits.append(self._logits(hidden))
        return sigmoid(np.concatenate(logits))

    def layers(self) -> list[np.ndarray]:
        """Return the trainable parameters, excluding the embeddings."""
        return [*self.filters, self.filter_bias, self.output, self.output_bias]

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Gradients:
        """Compute the gradients of the mean log loss for a batch from :func:`embedding_rows`."""
        vectors = self._vectors(rows)
        hidden, top_positions = self._pooled(vectors, offsets)
        logit_grads = (sigmoid(self._logits(hidden)) - labels) / len(labels)
        pooled_grads = logit_grads[:, None, None] * self.output * (hidden > 0)

        positions, vector_grads, filter_grads = [], [], []
        for i, kernel in enumerate(self.filters):
            channels = slice(i * FILTERS_PER_WIDTH, (i + 1) * FILTERS_PER_WIDTH)
            starts = np.vstack(top_positions[..., channels])
            grads = np.vstack(pooled_grads[..., channels])
            window = starts + np.arange(len(kernel))[:, None, None]
            filter_grads.append(np.einsum("pf,wpfd->wfd", grads, vectors[window]))
            positions.append(window.ravel())
            vector_grads.append(
                np.einsum("pf,wfd->wpfd", grads, kernel).reshape(-1, EMBEDDING_DIM)
            )
        active_rows, inverse = np.unique(
            rows[:, np.concatenate(positions)], return_inverse=True
        )
        row_grads = np.zeros((len(active_rows), EMBEDDING_DIM))
        np.add.at(row_grads, inverse, np.concatenate(vector_grads)[None])
        row_grads[active_rows == PADDING_ROW] = 0
        head_grads = [
            pooled_grads.sum(axis=0),
            np.tensordot(logit_grads, hidden, 1),
            logit_grads.sum(keepdims=True),
        ]
        return Gradients(active_rows, row_grads, filter_grads + head_grads)

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(indices, axis=0) for indices in rows)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Return the convolution output, with one row per filter and one column per window start."""
        feature_maps = []
        for kernel in self.filters:
            feature_map = kernel[0] @ vectors.T
            for shift in range(1, len(kernel)):
                feature_map[:, :-shift] += kernel[shift] @ vectors[shift:].T
            feature_maps.append(feature_map)
        return np.concatenate(feature_maps)

    def _pooled(
        self, vectors: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return k-max pooled ReLU activations and their word positions, shaped (text, k, filter)."""
        feature_maps = self._responses(vectors)
        filter_indices = np.arange(len(feature_maps))
        positions = np.zeros((len(offsets) - 1, POOL_TOP_K, len(feature_maps)), np.intp)
        top_values = np.zeros(positions.shape)
        for text_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
            text_maps = feature_maps[:, start : stop - max(KERNEL_WIDTHS) + 1].copy()
            for k in range(POOL_TOP_K):
                positions[text_idx, k] = max_indices = text_maps.argmax(axis=1)
                top_values[text_idx, k] = text_maps[filter_indices, max_indices]
                text_maps[filter_indices, max_indices] = -np.inf
        return (
            np.maximum(top_values + self.filter_bias, 0),
            positions + offsets[:-1, None, None],
        )

    def _logits(self, hidden: np.ndarray) -> np.ndarray:
        return np.tensordot(hidden, self.output, 2) + self.output_bias


def train(
    texts: pa.Array, labels: np.ndarray, base_rate: float, seed: int = 0
) -> ConvNet:
    """Fit a network on class-balanced batches, then adjust its bias to the ``base_rate`` of label 1.

    Embeddings are trained with plain SGD: an adaptive optimiser would update a rare word as much as
    a common one, and let the network memorise texts. If either class is missing, the model predicts
    the base rate for every text.
    """
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    examples = []
    for chunk in arrays.slices(texts):
        rows, offsets = embedding_rows(texts[chunk])
        examples += np.hsplit(rows, offsets[1:-1])
    net = _init_network(_shrunk_log_odds(examples, labels), rng)
    if all(map(len, class_indices)):
        optimiser = Adam(net.layers(), _LEARNING_RATE)
        for lr_scale in np.linspace(1, 0, _STEPS, endpoint=False).tolist():
            batch = np.concatenate(
                [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
            )
            batch_examples = [examples[i] for i in batch]
            offsets = arrays.lengths_to_offsets(
                [example.shape[1] for example in batch_examples]
            )
            grads = net.gradients(np.hstack(batch_examples), offsets, labels[batch])
            net.embeddings[grads.rows] -= (
                lr_scale * _EMBEDDING_LEARNING_RATE * grads.by_row
            )
            grads_and_params = zip(grads.by_layer, net.layers())
            optimiser.step(
                [grad + _WEIGHT_DECAY * param for grad, param in grads_and_params],
                lr_scale,
            )
    else:
        net.output[:] = net.output_bias[:] = 0
    net.output_bias[:] += np.log(base_rate / (1 - base_rate))
    return net


def _shrunk_log_odds(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each hashed row's log-odds for label 1, shrunk towards zero where evidence is weak.

    A text contributes one count per distinct word that maps to the row, capped at ``POOL_TOP_K``.
    """
    hits = np.zeros((2, PADDING_ROW + 1))
    for example, label in zip(examples, labels):
        distinct_words = example[:, np.unique(example[0], return_index=True)[1]]
        rows, counts = np.unique(distinct_words, return_counts=True)
        hits[label, rows] += np.minimum(counts, POOL_TOP_K)
    trials = POOL_TOP_K * np.bincount(labels, minlength=2)[:, None]
    pooled_rate = (hits.sum(axis=0) + 1) / (trials.sum() + 2)
    rates = (hits + 0.5) / (trials + 1)
    llr = hits * np.log(rates / pooled_rate) + (trials - hits) * np.log(
        (1 - rates) / (1 - pooled_rate)
    )
    confidence = (
        sigmoid(2 * llr.sum(axis=0) - _SHRINKAGE_STRENGTH) * hits[1] / (hits[1] + 10)
    )
    return (confidence * np.log(rates[1] / rates[0]))[:PADDING_ROW]


def _init_network(log_odds: np.ndarray, rng: np.random.Generator) -> ConvNet:
    """Initialise one embedding dimension from ``log_odds``, so pooling selects informative words."""

    def sample_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) / 10

    embeddings = sample_weights(PADDING_ROW + 1, EMBEDDING_DIM) / 10
    embeddings[:PADDING_ROW, 0], embeddings[PADDING_ROW] = (
        log_odds / (1 + len(STEM_BYTES)),
        0,
    )
    filters = tuple(
        sample_weights(width, FILTERS_PER_WIDTH, EMBEDDING_DIM)
        for width in KERNEL_WIDTHS
    )
    for kernel in filters:
        kernel[:, :, 0] += 1 / len(kernel)
    bias = np.zeros((POOL_TOP_K, len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH))
    output = np.full(bias.shape, 1 / bias.size)
    return ConvNet(embeddings, filters, bias, output, np.array([-1.0]))
