"""Document quality classifier based on a small byte-level convolutional neural network (CNN).

Each text is split into overlapping chunks, which pass through a convolution and max pooling. The activations are then
averaged over the chunks to measure how much of the text matches each filter, regardless of its length, and a logistic
output layer converts the averages to a probability. No tokenizer or vocabulary is needed, so any language is supported.

The kernels are too narrow to detect repetitive text, so an extra input channel flags repeated byte sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from twinsift.llm.arrays import Ragged, ranges, sliding_window_reduce
from twinsift.llm.batches import map_text_batches, iter_text_batches
from twinsift.llm.training import (
    Adam,
    SampleLimits,
    clean_labels,
    sample_texts,
    sigmoid,
)

CHUNK_BYTES, CHUNK_OVERLAP = 256, 8
FILTERS, FILTER_BYTES = 16, 5
# One channel per byte value, plus a repeat flag for 8-byte sequences that also start up to ECHO_REACH bytes earlier.
CHANNELS, ECHO_REACH = 257, 32

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_CHUNKS_PER_BATCH = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Documents per training step and maximum chunks per document. Each step resamples chunks from the whole document.
_STEP_DOCUMENTS, _STEP_CHUNKS = 96, 3
# Each step crops its chunks to one of these widths, so the model learns to detect each low-quality signal on its own.
_STEP_WIDTHS = (32, 64, CHUNK_BYTES)
_LEARNING_RATE, _WEIGHT_DECAY = 0.03, 5e-4


def chunks_of(texts: Ragged) -> Ragged:
    """Split each text into overlapping chunks, stored as rows of a byte matrix.

    The last chunk is aligned to the end of the text. An empty text produces one chunk of padding.
    """
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    padded = Ragged.of_lengths(np.empty(0), np.maximum(texts.lengths, CHUNK_BYTES))
    data = np.insert(
        texts.values,
        np.repeat(texts.offsets[1:], padded.lengths - texts.lengths),
        _PADDING,
    )
    counts = -(-(padded.lengths - CHUNK_OVERLAP) // stride)
    starts = np.repeat(padded.offsets[:-1], counts) + stride * ranges(0, counts)
    starts = np.minimum(starts, np.repeat(padded.offsets[1:] - CHUNK_BYTES, counts))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    return Ragged.of_lengths(windows[starts], counts)


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Return the chunks with 256 added to each byte that starts a repeated 8-byte sequence."""
    symbols = chunks.astype(np.uint16)
    for batch in np.array_split(symbols, len(symbols) // (8 * _CHUNKS_PER_BATCH) + 1):
        hashes = sliding_window_reduce(
            batch.T.astype(np.uint32, order="C"),
            8,
            lambda left, right: left * _HASH_MULTIPLIER ^ right,
        )
        is_repeat = np.zeros(hashes.shape, bool)
        for lag in range(1, ECHO_REACH + 1):
            is_repeat[lag:] |= hashes[lag:] == hashes[:-lag]
        batch[:, : len(hashes)] += is_repeat.T * np.uint16(256)
    return symbols


@dataclass(frozen=True)
class QualityModel:
    """CNN parameters. ``filters[k, c]`` holds each filter's weight for channel ``c`` at kernel offset ``k``."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> QualityModel:
        """Initialise a model with random filters and zero output weights, which scores every text 0.5."""
        filters = rng.normal(0, 0.1, (FILTER_BYTES, CHANNELS, FILTERS)).astype(
            np.float32
        )
        return cls(filters, np.zeros(FILTERS), np.zeros(1))

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        chunks = chunks_of(texts)
        max_pooled = np.concatenate(
            [
                batch.max(axis=0)
                for batch in self._responses(_mark_repeats(chunks.values))
            ]
        )
        return self._output(
            _mean_pool_peaks(np.tanh(max_pooled.astype(np.float64)), chunks)
        )

    def gradients(self, chunks: Ragged, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss with respect to the filters, weights and bias."""
        symbols = _mark_repeats(chunks.values)
        feature_maps = np.concatenate(list(self._responses(symbols)), axis=1)
        max_pooled = feature_maps.max(axis=0)
        activations = np.tanh(max_pooled.astype(np.float64))
        features = _mean_pool_peaks(activations, chunks)
        logit_grads = (self._output(features) - labels) / len(labels)

        pooled_grads = (
            (logit_grads / chunks.lengths)[chunks.owners, None]
            * self.weights
            * (1 - activations**2)
        )
        # Max pooling backpropagates only to the window where each filter has its maximum.
        max_positions = (feature_maps == max_pooled).argmax(axis=0)
        filter_grads = np.zeros(self.filters.shape)
        for offset, offset_grads in enumerate(filter_grads):
            is_repeat, byte_values = np.divmod(
                np.take_along_axis(symbols, max_positions + offset, 1), 256
            )
            np.add.at(offset_grads, (byte_values, np.arange(FILTERS)), pooled_grads)
            offset_grads[-1] = (pooled_grads * is_repeat).sum(axis=0)
        return [filter_grads, logit_grads @ features, logit_grads.sum(keepdims=True)]

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution output for each batch of chunks, with shape ``(position, chunk, filter)``."""
        num_positions = chunks.shape[1] - FILTER_BYTES + 1
        lookup_tables = np.concatenate(
            [self.filters[:, :-1], self.filters[:, :-1] + self.filters[:, -1:]], axis=1
        )
        for start in range(0, max(len(chunks), 1), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            feature_maps = lookup_tables[0].take(batch[:num_positions], axis=0)
            for offset in range(1, FILTER_BYTES):
                feature_maps += lookup_tables[offset].take(
                    batch[offset : offset + num_positions], axis=0
                )
            yield feature_maps

    def _output(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.weights).sum(axis=1) + self.bias)


def _mean_pool_peaks(activations: np.ndarray, chunks: Ragged) -> np.ndarray:
    """Average each filter's max-pooled activations over the chunks of each text."""
    return np.add.reduceat(activations, chunks.offsets[:-1]) / chunks.lengths[:, None]


def fit_quality_model(
    texts: Ragged, labels: np.ndarray, steps: int = 600, seed: int = 0
) -> QualityModel:
    """Train the network with stochastic gradient descent. Return an untrained model if there are no examples.

    Sampling is class-balanced, so the model also learns rare kinds of low-quality text and its scores do not depend
    on the class distribution of the labelled corpus.
    """
    rng = np.random.default_rng(seed % 2**64)
    model = QualityModel.untrained(rng)
    if not len(labels):
        return model
    chunks = Ragged.joined(map(chunks_of, iter_text_batches(texts.as_binary())))
    parameters = [model.filters, model.weights, model.bias]
    optimiser = Adam(parameters, _LEARNING_RATE, steps)
    classes = np.rint(labels).astype(int)
    sample_weights = 1 / np.bincount(classes)[classes]
    for batch_indices in rng.choice(
        len(labels), (steps, _STEP_DOCUMENTS), p=sample_weights / sample_weights.sum()
    ):
        chunk_counts = chunks.lengths[batch_indices]
        sample_sizes = np.minimum(chunk_counts, _STEP_CHUNKS)
        positions = (
            ranges(0, sample_sizes) + rng.random(sample_sizes.sum())
        ) * np.repeat(chunk_counts / sample_sizes, sample_sizes)
        sampled = chunks.values[
            np.repeat(chunks.offsets[batch_indices], sample_sizes)
            + positions.astype(np.int64)
        ]
        width = rng.choice(_STEP_WIDTHS)
        cropped = sampled[:, rng.integers(CHUNK_BYTES - width + 1) :][:, :width]
        gradients = model.gradients(
            Ragged.of_lengths(cropped, sample_sizes), labels[batch_indices]
        )
        optimiser.descend(
            [
                gradient + _WEIGHT_DECAY * param
                for gradient, param in zip(gradients, parameters)
            ]
        )
    return model


def train_quality_model(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Train the model on ``labels`` (``doc_id``, ``quality``: 1 for high quality), sampling within ``limits``.

    Null labels and labels with no matching document are ignored. If no valid labels remain, every text scores 0.5.
    """
    return fit_quality_model(
        *sample_texts(documents, clean_labels(labels, "quality"), limits),
        seed=limits.seed,
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return a column with the probability that ``text`` is high quality.

    The score uses the full text and is independent of other rows. Nulls are scored as empty strings.
    """

    def score_quality(texts: Ragged) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return map_text_batches(score_quality, text, "double")


def keep_good_documents(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Filter to rows whose ``text`` scores at least ``threshold``, preserving all columns and duplicate rows."""
    return documents.where(quality_score("text", model) >= threshold)
