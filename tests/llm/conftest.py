"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from twinsift.llm.unigram import load_model


@pytest.fixture(scope="session")
def tokenizer():
    return load_model()


@pytest.fixture
def small_batches(configure):
    """Use few shuffle partitions and small Arrow batches so that groups span batch boundaries."""
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
