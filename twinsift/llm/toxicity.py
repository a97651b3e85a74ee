"""Toxicity classifier trained without labelled negative examples.

Moderators label toxic documents, but the rest remain unlabelled. Non-negative positive-unlabelled (nnPU) learning
(Kiryo et al., 2017) estimates the risk on non-toxic texts by subtracting the toxic share from the unlabelled risk:

    risk = prior * loss(toxic as toxic) + max(0, loss(unlabelled as non-toxic) - prior * loss(toxic as non-toxic))

The model is logistic over binary document-level features, so a single insult is not diluted by a long document.
Each feature pairs a stem (a word or word prefix, used as language-agnostic stemming) with a frequency threshold. A stem
that appears in non-toxic texts by chance can still be predictive when it matches several words, or many relative to
the length of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.llm.arrays import Ragged, mixed, pack_prefixes, hash_spans
from twinsift.llm.batches import map_text_batches, iter_text_batches
from twinsift.llm.training import Adam, SampleLimits, sample_texts, sigmoid
from twinsift.llm.words import ascii_lowercase, find_runs

PREFIX_LENGTHS = (4, 5, 6, 7, 8)
# For each frequency level, the minimum count and minimum fraction of a text's distinct words that a stem must match.
FREQUENCY_THRESHOLDS = ((1, 0), (2, 0), (1, 1 / 100), (2, 1 / 400))

# A feature must be significantly more frequent in toxic texts and have at least this estimated precision.
_MIN_PRECISION = 0.5
_STEPS, _LEARNING_RATE = 400, 0.2
# Presence features get the least weight decay, so a stem that is predictive on its own needs no other frequency level.
_PRESENCE_DECAY, _OTHER_DECAY = 1e-6, 2e-5
_CHUNK_BYTES = 1 << 20


def extract_features(
    texts: Ragged, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as parallel arrays of text indices and feature ids.

    If ``among`` is given, return only features that share a stem with one of those feature ids.
    """
    text_indices, stems, distinct_word_counts = _extract_stems(texts)
    stems = mixed(stems) // len(FREQUENCY_THRESHOLDS)
    if among is not None:
        selected = np.flatnonzero(
            pc.is_in(stems, pa.array(among // len(FREQUENCY_THRESHOLDS)))
        )
        text_indices, stems = text_indices[selected], stems[selected]
    _, first_indices, stem_counts = np.unique(
        stems + mixed(text_indices.astype(np.uint64)),
        return_index=True,
        return_counts=True,
    )
    text_indices, stems = text_indices[first_indices], stems[first_indices]
    meets_threshold = [
        stem_counts
        >= np.maximum(min_count, min_fraction * distinct_word_counts[text_indices])
        for min_count, min_fraction in FREQUENCY_THRESHOLDS
    ]
    levels, matches = np.nonzero(meets_threshold)
    return text_indices[matches], stems[matches] * len(
        FREQUENCY_THRESHOLDS
    ) + levels.astype(np.uint64)


def _extract_stems(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and stem id of each distinct word and its prefixes, and the distinct word count per text.

    Words are runs of ASCII letters and non-ASCII characters.
    """
    data = ascii_lowercase(texts.values)
    starts, ends = find_runs(
        (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80), texts.offsets
    )
    words = Ragged(
        hash_spans(data, starts, ends), np.searchsorted(starts, texts.offsets)
    )
    first_indices = words.first_occurrences()
    starts, word_lengths = starts[first_indices], (ends - starts)[first_indices]
    text_indices = [words.owners[first_indices]]
    stems = [words.values[first_indices]]
    for prefix_length in PREFIX_LENGTHS:
        long_enough = np.flatnonzero(word_lengths >= prefix_length)
        text_indices.append(text_indices[0][long_enough])
        stems.append(pack_prefixes(data, starts[long_enough], prefix_length))
    return (
        np.concatenate(text_indices),
        np.concatenate(stems),
        np.bincount(text_indices[0], minlength=len(texts)),
    )


def _document_frequencies(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return all feature ids in ascending order, and their document frequencies."""
    features = np.zeros(0, np.uint64)
    counts = np.zeros(0)
    for batch in iter_text_batches(texts.as_binary(), _CHUNK_BYTES):
        batch_features = np.unique_counts(extract_features(batch)[1])
        features, inverse = np.unique_inverse(
            np.concatenate([features, batch_features.values])
        )
        counts = np.bincount(inverse, np.concatenate([counts, batch_features.counts]))
    return features, counts


def select_features(toxic: Ragged, unlabelled: Ragged, prior: float) -> np.ndarray:
    """Select features that are significantly more frequent in toxic texts, correcting for multiple comparisons."""
    features, toxic_counts = _document_frequencies(toxic)
    features = features[toxic_counts > 1]
    toxic_counts = toxic_counts[toxic_counts > 1]
    unlabelled_counts = np.bincount(
        _feature_indices(unlabelled, features).values, minlength=len(features)
    )

    expected = len(toxic) / (len(toxic) + len(unlabelled))
    observed = toxic_counts / (toxic_counts + unlabelled_counts)
    log_likelihood_ratio = toxic_counts * np.log(observed / expected)
    log_likelihood_ratio += unlabelled_counts * np.log(
        np.maximum(1 - observed, 1e-12) / (1 - expected)
    )
    is_precise = prior * toxic_counts / len(toxic) >= max(
        _MIN_PRECISION, prior
    ) * unlabelled_counts / len(unlabelled)
    return features[is_precise & (log_likelihood_ratio > np.log1p(len(features)))]


def _feature_indices(texts: Ragged, features: np.ndarray) -> Ragged:
    """Return the indices into ``features`` of the features present in each text."""

    def encode_batch(batch: Ragged) -> Ragged:
        text_indices, feature_ids = extract_features(batch, among=features)
        indices = pc.index_in(feature_ids, pa.array(features)).fill_null(-1).to_numpy()
        text_indices = text_indices[indices >= 0]
        indices = indices[indices >= 0]
        return Ragged.of_lengths(
            indices[np.lexsort((indices, text_indices))],
            np.bincount(text_indices, minlength=len(batch)),
        )

    return Ragged.joined(
        map(encode_batch, iter_text_batches(texts.as_binary(), _CHUNK_BYTES))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with one weight per feature id in ``cues``. ``bias`` is the logit of a text with no features."""

    cues: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, feature_indices: Ragged) -> np.ndarray:
        """Compute the logit for each row of feature indices."""
        return (
            np.bincount(
                feature_indices.owners,
                self.weights[feature_indices.values],
                len(feature_indices),
            )
            + self.bias
        )

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        return sigmoid(self.logits(_feature_indices(texts, self.cues)))


def risk_gradients(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the nnPU gradients with respect to the logits of both samples, using the sigmoid loss.

    A negative risk estimate for non-toxic texts indicates that the model is overfitting the toxic sample. In that
    case, the gradients increase that estimate instead of reducing the overall risk.
    """
    toxic = sigmoid(toxic)
    unlabelled = sigmoid(unlabelled)
    toxic_grads = -prior * toxic * (1 - toxic) / len(toxic)
    unlabelled_grads = unlabelled * (1 - unlabelled) / len(unlabelled)
    if unlabelled.mean() < prior * toxic.mean():
        return -toxic_grads, -unlabelled_grads
    # The loss is symmetric, so both risk terms contribute the same gradient for a toxic example.
    return 2 * toxic_grads, unlabelled_grads


def fit_toxicity_model(
    toxic: Ragged, unlabelled: Ragged, prior: float
) -> ToxicityModel:
    """Fit the model by minimising the nnPU risk. If either sample is empty, the model always predicts the prior."""
    if not 0 < prior < 1:
        raise ValueError(
            f"The share of toxic documents must lie between 0 and 1, not at {prior}"
        )
    bias = np.log([prior / (1 - prior)])
    if not len(toxic) or not len(unlabelled):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias)
    features = select_features(toxic, unlabelled, prior)
    model = ToxicityModel(features, np.zeros(len(features)), bias)
    samples = [
        _feature_indices(toxic, features),
        _feature_indices(unlabelled, features),
    ]
    optimiser = Adam([model.weights, model.bias], _LEARNING_RATE, _STEPS)
    weight_decay = np.where(
        features % len(FREQUENCY_THRESHOLDS) == 0, _PRESENCE_DECAY, _OTHER_DECAY
    )
    for _ in range(_STEPS):
        weight_grads = weight_decay * model.weights
        bias_grad = np.zeros(1)
        for sample, logit_grads in zip(
            samples, risk_gradients(*map(model.logits, samples), prior)
        ):
            weight_grads += np.bincount(
                sample.values, np.repeat(logit_grads, sample.lengths), len(features)
            )
            bias_grad += logit_grads.sum()
        optimiser.descend([weight_grads, bias_grad])
        # Keep weights non-negative so that adding benign words cannot offset toxic ones.
        np.maximum(model.weights, 0, out=model.weights)
    return model


def train_toxicity_model(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train with documents whose ``doc_id`` is in ``toxic_ids`` as positives and all documents as unlabelled data.

    ``prior`` is the fraction of all documents that are toxic. ``limits`` applies to each of the two samples. Null,
    duplicate and unmatched ids in ``toxic_ids`` are ignored. If no valid ids remain, the model always predicts the
    prior.
    """
    toxic, _ = sample_texts(
        documents,
        toxic_ids.select("doc_id", F.lit(1.0).alias("label")).distinct(),
        limits,
    )
    unlabelled, _ = sample_texts(documents, None, limits)
    return fit_toxicity_model(toxic, unlabelled, prior)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return a column with the probability that ``text`` is toxic.

    The score uses the full text and is independent of other rows, so identical texts get the same score in any table.
    Null and empty texts are scored as texts with no features.
    """

    def score_toxicity(texts: Ragged) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return map_text_batches(score_toxicity, text, "double")
