"""Test similarity digests: feature selection against a reference loop, and similarity scores for known edits."""

from __future__ import annotations

import base64
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, edited, random_text, to_ragged
from tests.support import create_df
from twinsift.llm import feature_digest
from twinsift.llm.feature_digest import (
    ENTROPY_CLASSES,
    MIN_WINS,
    WINDOW_BYTES,
    entropy_classes,
)

TEXT = random_text(1, 6_000)


@pytest.fixture(scope="module")
def ranks(spark):
    return feature_digest.compute_entropy_ranks(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(seed, random_text(seed, 2_000)) for seed in range(10)],
        )
    )


def get_entropy_classes(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return entropy_classes(data)[: max(len(data) - WINDOW_BYTES + 1, 0)].tolist()


def test_rolling_entropy_matches_per_window_entropy():
    text = random_text(2, 100) + "a" * 70 + "".join(map(chr, range(33, 110)))
    for start, entropy_class in enumerate(get_entropy_classes(text)):
        probabilities = [
            count / WINDOW_BYTES
            for count in Counter(text.encode()[start : start + WINDOW_BYTES]).values()
        ]
        assert (
            abs(entropy_class + 1000 / 6 * sum(p * math.log2(p) for p in probabilities))
            <= 1
        )


def test_entropy_classes_are_ranked_by_frequency(ranks):
    counts = Counter(
        entropy_class
        for seed in range(10)
        for entropy_class in get_entropy_classes(random_text(seed, 2_000))
    )
    assert np.argsort(ranks).tolist() == sorted(
        range(ENTROPY_CLASSES), key=lambda c: (counts[c], -c)
    )


def test_batched_window_selection_matches_per_text_reference(ranks):
    def select_expected_windows(text: str) -> list[int]:
        ranked = [
            (ranks[entropy_class], start)
            for start, entropy_class in enumerate(get_entropy_classes(text))
        ]
        runs = (
            ranked[max(run_start, 0) : run_start + WINDOW_BYTES]
            for run_start in range(1 - WINDOW_BYTES, len(ranked))
        )
        return sorted(
            start
            for start, wins in Counter(min(run)[1] for run in runs if run).items()
            if wins >= MIN_WINS
        )

    texts = [
        random_text(3, 200),
        "",
        "short",
        "x" * 64,
        random_text(4, 12),
        "y" * 500,
        random_text(5, 90),
    ]
    batch = to_ragged(texts)
    expected = [
        offset + start
        for offset, text in zip(batch.offsets, texts)
        for start in select_expected_windows(text)
    ]
    assert feature_digest.select_windows(batch, ranks).tolist() == expected


def test_similarity_is_symmetric_and_reflects_content_overlap(spark, ranks):
    cases = {
        "same": (TEXT, 1, 1),
        "shifted": ("A few words first. " + TEXT, 0.9, 1),
        "edited": (edited(TEXT, 1, 30), 0.8, 0.99),
        "excerpt": (TEXT[1_000:3_000], 0.8, 1),
        "half": (TEXT[: len(TEXT) // 2] + random_text(2, 3_000), 0.35, 0.6),
        "unrelated": (random_text(3, 6_000), 0, 0.02),
        "tiny": ("tiny", 0, 0),
        "null": (None, 0, 0),
    }
    pairs_df = create_df(
        spark,
        "name string, a string, b string",
        [(name, TEXT, case[0]) for name, case in cases.items()],
    )
    a = feature_digest.digest("a", ranks)
    b = feature_digest.digest("b", ranks)
    scores_df = pairs_df.select(
        "name",
        feature_digest.digest_similarity(a, b),
        feature_digest.digest_similarity(b, a),
    )
    for name, score_ab, score_ba in scores_df.collect():
        assert cases[name][1] <= score_ab == score_ba <= cases[name][2], name


def test_fingerprints_null_empty_short_duplicate_and_long_texts(spark):
    texts = [None, "", "tiny", "tinY", TEXT, TEXT, random_text(9, 300_000)]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).selectExpr(
        "*", "0 AS fingerprint"
    )
    digests = [
        row.fingerprint
        for row in feature_digest.fingerprint_documents(docs_df)
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        digests[0] == digests[1] == ""
        and digests[2] != digests[3]
        and digests[4] == digests[5]
    )
    assert 0.01 < len(base64.b64decode(digests[6])) / len(texts[6]) < 0.05
    assert (
        feature_digest.digest_likeness(None, "")
        == feature_digest.digest_likeness(digests[2], digests[2])
        == 1
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        feature_digest.fingerprint_documents(
            create_df(spark, DOCUMENTS_SCHEMA, [])
        ).collect()
        == []
    )
