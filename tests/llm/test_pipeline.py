"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from tests.llm.support import edited, split_words
from tests.support import assert_rows, data_folder, create_df
from twinsift.llm.corpus import read_corpus_table
from twinsift.llm.unigram import decode_ids
from twinsift.sources.scratch import written

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, documents_df, folder: str) -> list:
    return [
        documents_df := written(stage(spark, documents_df, folder))
        for _, stage in corpus_pipeline.STAGES
    ]


def test_all_stages_are_applied_and_handle_edge_cases(spark, tokenizer):
    folder = data_folder("sf0.01")
    high_quality_ids_df = (
        read_corpus_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    )
    clean_df = read_corpus_table(spark, folder, "documents").join(
        high_quality_ids_df, "doc_id"
    )
    first_text, second_text = (
        " ".join(row.text.split())
        for row in clean_df.where("n_chars > 3000").orderBy("doc_id").take(2)
    )
    reversed_text = " ".join(reversed(second_text.split()))
    # Synthetic rows: junk, a near-duplicate, text with a copied passage, a copied passage alone, and edge cases.
    synthetic_texts = {
        9001: first_text.replace(" ", "$$$ "),
        9002: edited(first_text, 0, 2),
        9003: f"{reversed_text} {' '.join(first_text.split()[20:90])}",
        9004: " ".join(first_text.split()[100:200]),
        9005: None,
        9006: "",
        None: second_text * 200,
    }
    synthetic_df = create_df(
        spark,
        CORPUS_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in synthetic_texts.items()],
    )
    documents_df = (
        clean_df.unionByName(synthetic_df)
        .unionByName(synthetic_df)
        .selectExpr("*", "1 AS copies", "2 AS row", "3 AS removed_chars")
    )

    *stage_dfs, encoded_df = run_stages(spark, documents_df, folder)
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs)
    filtered, doc_deduped, passage_deduped, mixed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert (
        9001 not in filtered
        and len(filtered.keys() - synthetic_texts.keys()) > 0.99 * clean_df.count()
    )
    assert 9002 in filtered and 9002 not in doc_deduped
    assert (
        9004 in doc_deduped and 9004 not in passage_deduped and None in passage_deduped
    )
    assert (
        passage_deduped[9003].text == f"{reversed_text} "
        and passage_deduped[9003].n_chars == len(reversed_text) + 1
    )
    assert all(
        row == passage_deduped[doc_id] and row[-3:] == (1, 2, 3)
        for doc_id, row in mixed.items()
    )

    before_mix, after_mix = (
        Counter(row.text for row in df.collect()) for df in stage_dfs[2:]
    )
    words_before, words_after = (
        sum(len(split_words(text)) for text in texts.elements())
        for texts in (before_mix, after_mix)
    )
    assert words_after > words_before and all(
        after_mix[text] <= 2 * before_mix[text] for text in after_mix
    )
    assert_rows(
        encoded_df.select(decode_ids("token_ids", tokenizer)),
        [(text or "",) for text in after_mix.elements()],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, data_folder("sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resumed_run_skips_completed_stages(spark, tmp_path, monkeypatch):
    def select_subset(spark, documents_df, folder):
        return documents_df.where("doc_id < 3")

    folder = data_folder("sf0.001")
    failing_stage = Mock(side_effect=OSError("simulated crash"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", select_subset), ("second", failing_stage)]
    )
    with pytest.raises(OSError, match="simulated crash"):
        corpus_pipeline.run_pipeline(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", corpus_pipeline.encode_pieces)],
    )
    corpus_pipeline.run_pipeline(spark, folder, str(tmp_path))
    assert_rows(
        spark.read.parquet(str(tmp_path / "second"))
        .where("n_tokens > 0")
        .select("doc_id"),
        [(0,), (1,), (2,)],
    )
