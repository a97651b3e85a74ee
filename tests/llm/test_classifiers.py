"""Test the quality and toxicity classifiers: gradients, held-out accuracy and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENTS_SCHEMA, random_words, random_text, to_ragged
from tests.support import roc_auc, assert_rows, data_folder, create_df
from twinsift.llm import quality, queries, toxicity
from twinsift.llm.corpus import read_corpus_table
from twinsift.llm.training import (
    SampleLimits,
    fold_id,
    sample_texts,
    save_model,
    load_classifier,
    sigmoid,
)

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic placeholders for low-quality text and toxic words.
JUNK = "$$$ ### "
TOXIC_WORDS = ("zzyzx", "qwrtz", "vxjvxj")


def with_junk(text: str) -> str:
    return text.replace(" ", JUNK)


@pytest.fixture(scope="module")
def quality_model():
    texts = [random_text(seed, 10 + seed) for seed in range(60)]
    return quality.fit_quality_model(
        to_ragged(texts + list(map(with_junk, texts))),
        np.repeat([1.0, 0.0], 60),
        steps=150,
    )


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 504, 505, 2_000])
def test_chunks_cover_every_filter_window(size):
    text = "".join(random.Random(size).choices("abcdefghijklmnopqrstuvwxyz", k=size))
    chunks = [
        bytes(chunk)
        for chunk in quality.chunks_of(to_ragged(["BEFORE", text, "AFTER"]))[1]
    ]
    assert chunks and all(chunk.rstrip(b"\xff") in text.encode() for chunk in chunks)
    assert all(
        any(text[i : i + quality.FILTER_BYTES].encode() in chunk for chunk in chunks)
        for i in range(size)
    )


def test_quality_model_detects_repeated_words_wider_than_filters():
    def make_repetitive_text(seed: int) -> str:
        return " ".join(word for word in random_words(seed, 6) for _ in range(10))

    def make_examples(seeds: range):
        return to_ragged(
            [
                *(random_text(seed, 60) for seed in seeds),
                *map(make_repetitive_text, seeds),
            ]
        )

    model = quality.fit_quality_model(
        make_examples(range(20)), np.repeat([1.0, 0.0], 20)
    )
    clean_scores, repetitive_scores = model.probabilities(
        make_examples(range(20, 70))
    ).reshape(2, -1)
    assert repetitive_scores.max() < 0.3 < clean_scores.min()


def test_quality_model_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [
        rng.normal(0, 0.3, array.shape)
        for array in vars(quality.QualityModel.untrained(rng)).values()
    ]
    directions = [rng.normal(size=parameter.shape) for parameter in parameters]
    texts = to_ragged([random_text(1, 150), "", JUNK])
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss(step: float) -> float:
        scores = quality.QualityModel(
            *(p + step * d for p, d in zip(parameters, directions))
        ).probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients = quality.QualityModel(*parameters).gradients(
        quality.chunks_of(texts), labels
    )
    directional_derivative = sum(
        (gradient * direction).sum()
        for gradient, direction in zip(gradients, directions)
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-8) - compute_loss(-1e-8)) / 2e-8, rel=1e-4
    )


def test_quality_filter_scores_full_text(spark, quality_model):
    clean_text = random_text(100, 200_000)
    clean_prefix = random_text(101, 2_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_prefix),
        (2, clean_prefix + with_junk(clean_text)),
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", "'own' AS score")
    filtered_df = quality.keep_good_documents(docs_df, quality_model, 0.3)
    assert_rows(
        filtered_df.select("doc_id", "score"), [(1, "own"), (1, "own"), (None, "own")]
    )


def test_null_and_empty_texts_have_equal_scores(spark, quality_model):
    toxicity_model = toxicity.fit_toxicity_model(
        to_ragged(["zzyzx"] * 9), to_ragged(["zzyzx"] + ["fine"] * 9), 0.1
    )
    score_cols = (
        quality.quality_score("text", quality_model),
        toxicity.toxicity_score("text", toxicity_model),
    )
    null_scores, empty_scores = (
        create_df(spark, DOCUMENTS_SCHEMA, [(1, None), (2, "")])
        .select(*score_cols)
        .collect()
    )
    assert null_scores == empty_scores and all(
        0 <= score <= 1 for score in empty_scores
    )


@pytest.mark.parametrize("rows", [[], [(1, "a text"), (None, None)]])
def test_scores_are_neutral_without_valid_labels(spark, rows):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    labels_df = create_df(spark, LABELS_SCHEMA, [(1, None), (None, 1), (7, 0)])
    scores_df = docs_df.select(
        quality.quality_score("text", quality.train_quality_model(docs_df, labels_df)),
        F.round(
            toxicity.toxicity_score(
                "text", toxicity.train_toxicity_model(docs_df, labels_df.dropna(), 0.2)
            ),
            9,
        ),
    )
    assert_rows(scores_df, [(0.5, 0.2)] * len(rows))


def test_sampling_respects_limits_and_ignores_partitioning_and_duplicates(spark):
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(seed, random_text(seed, 20 + seed)) for seed in range(100)],
    )
    for limits in (SampleLimits(documents=10), SampleLimits(bytes=3_000)):
        texts, _ = sample_texts(docs_df, None, limits)
        resampled_texts, _ = sample_texts(
            docs_df.union(docs_df).repartition(5), None, limits
        )
        assert 0 < len(texts) <= limits.documents and len(texts.values) <= limits.bytes
        assert texts.as_binary() == resampled_texts.as_binary()


def test_gradient_step_increases_negative_risk_and_decreases_positive_risk():
    def compute_risks(toxic: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
        non_toxic_risk = sigmoid(unlabelled).mean() - 0.3 * sigmoid(toxic).mean()
        return np.array([non_toxic_risk, 0.3 * sigmoid(-toxic).mean() + non_toxic_risk])

    def compute_risk_deltas(toxic: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
        toxic_grad, unlabelled_grad = toxicity.risk_gradients(toxic, unlabelled, 0.3)
        return compute_risks(
            toxic - toxic_grad, unlabelled - unlabelled_grad
        ) - compute_risks(toxic, unlabelled)

    assert compute_risk_deltas(np.array([3.0, 4.0]), np.full(5, -4.0))[0] > 0
    assert compute_risk_deltas(np.array([0.0, 1.0]), np.full(5, 1.0))[1] < 0


def test_toxicity_model_learns_despite_positives_in_unlabelled_data():
    rng = random.Random(0)
    vocabulary = random_words(0, 300)

    def make_text(is_toxic: bool, num_words: int = 40) -> str:
        return " ".join(
            rng.choices(vocabulary, k=num_words)
            + [rng.choice(TOXIC_WORDS).title() + "!"] * is_toxic
        )

    toxic = [make_text(True) for _ in range(150)]
    unlabelled = [make_text(i % 5 == 0) for i in range(1_000)]
    model = toxicity.fit_toxicity_model(to_ragged(toxic), to_ragged(unlabelled), 0.2)
    for num_words in (1, 40, 200_000):
        non_toxic_score, toxic_score = model.probabilities(
            to_ragged([make_text(False, num_words), make_text(True, num_words)])
        )
        assert non_toxic_score < 0.1 and toxic_score > 0.7


def test_toxicity_model_distinguishes_frequent_from_incidental_stem_matches():
    rng = random.Random(0)
    vocabulary = random_words(0, 3_000)

    def make_text(num_words: int, num_stem_words: int) -> str:
        suffixes = rng.sample(vocabulary, num_stem_words)
        return " ".join(
            rng.choices(vocabulary, k=num_words)
            + [TOXIC_WORDS[0] + suffix for suffix in suffixes]
        )

    toxic = [make_text(100, 3) for _ in range(300)]
    unlabelled = toxic[150:] + [make_text(600, i % 2) for i in range(850)]
    model = toxicity.fit_toxicity_model(
        to_ragged(toxic[:150]), to_ragged(unlabelled), 0.15
    )
    incidental_score, toxic_score = model.probabilities(
        to_ragged([make_text(600, 1), make_text(100, 3)])
    )
    assert incidental_score < 0.1 and toxic_score > 0.7


def test_save_and_load_preserves_model_scores(spark, tmp_path, quality_model):
    texts = to_ragged(["zzyzx", JUNK, random_text(1, 99)])
    path = str(tmp_path / "model.json")
    for model in (
        quality_model,
        toxicity.fit_toxicity_model(
            to_ragged(["zzyzx"] * 9), to_ragged(["fine"] * 9), 0.1
        ),
    ):
        save_model(spark, model, path)
        assert (
            load_classifier(spark, type(model), path).probabilities(texts)
            == model.probabilities(texts)
        ).all()


def test_rejects_out_of_range_prior():
    with pytest.raises(ValueError, match="between 0 and 1"):
        toxicity.fit_toxicity_model(to_ragged(["a"]), to_ragged(["b"]), 1.0)


@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (queries.quality_scores, "quality", 0.999),
        (queries.toxicity_scores, "toxic", 0.96),
    ],
)
def test_accuracy_on_held_out_documents(spark, query, label, least_area):
    folder = data_folder("sf0.1")
    rows = (
        query(spark, folder)
        .where("held_out")
        .join(read_corpus_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert roc_auc((row[label], row.score) for row in rows) > least_area
    assert np.mean([row.predicted == row[label] for row in rows]) > 0.98


@pytest.mark.parametrize(
    ("query", "folds", "held_out"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)],
)
def test_scores_ignore_held_out_labels_languages_and_sources(
    spark, tmp_path, query, folds, held_out
):
    folder = data_folder("sf0.01")
    flipped_labels = {
        name: F.abs((fold_id(folds) == held_out).cast("int") - F.col(name))
        for name in ("quality", "toxic")
    }
    read_corpus_table(spark, folder, "labels").withColumns(
        flipped_labels
    ).write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(query(spark, str(tmp_path)), query(spark, folder))
