"""Tests for the built-in corpus jobs: parity with reference SQL, CLI output and edge-case inputs."""

from __future__ import annotations

import pytest

from tests.llm.support import random_text
from tests.support import NAN, assert_matches_sql, assert_rows, data_folder, create_df
from twinsift.llm import queries
from twinsift.queries import catalog

JOBS = catalog.discover_checks([queries])
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row size tokens ticket copies label score bytes version spans start end vector content first root kept"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "near_duplicate_embeddings"]
)
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_folder(scale)
    assert_matches_sql(
        JOBS[name](spark, folder), getattr(queries, f"{name.upper()}_SQL"), folder
    )


def test_cli_writes_full_job_result(spark, tmp_path):
    folder = data_folder("sf0.01")
    output_path = str(tmp_path / "result")
    catalog.main(["piece_encoding", folder, f"--output={output_path}"], [queries])
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert_rows(
        spark.read.parquet(output_path).select("doc_id", "round_trip"),
        documents_df.selectExpr("doc_id", "true"),
    )


@pytest.fixture(scope="module", params=[0, 8], ids=["empty", "hostile"])
def corpus(request, spark, tmp_path_factory) -> tuple[str, int]:
    """Write a synthetic corpus with nulls, duplicates and conflicting columns; return its path and rows per table."""
    folder = tmp_path_factory.mktemp("corpus")
    text = random_text(1, 80)
    tables = {
        "documents": (
            "doc_id long, text string, source string",
            [(1, text, "a"), (2, text, None), (3, "", "a")],
        ),
        "labels": (
            "doc_id long, quality int, toxic int",
            [(1, 1, 1), (2, 0, None), (9, None, 1)],
        ),
        "embeddings": (
            "vec_id long, embedding array<float>",
            [(1, [1.0]), (2, [2.0]), (3, [NAN, None])],
        ),
    }
    for name, (schema, rows) in tables.items():
        df = create_df(spark, schema, [*rows, (None,) * 3] * 2).limit(request.param)
        df = df.selectExpr(
            "*", *(f"'own' AS {column}" for column in CONFLICTING_COLUMNS.split())
        )
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder), request.param


@pytest.mark.parametrize("name", JOBS)
def test_job_preserves_row_count_on_edge_case_input(spark, small_batches, corpus, name):
    folder, row_count = corpus
    assert len(JOBS[name](spark, folder).collect()) == row_count
