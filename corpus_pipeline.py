"""Turn raw documents into training tokens: quality filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus folder. Every stage except the last
preserves its input columns, including any extra ones, and all stages accept an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.llm import mixing, unigram
from twinsift.llm.corpus import read_corpus_table
from twinsift.llm.near_duplicates import drop_near_duplicates
from twinsift.llm.passages import remove_duplicate_passages
from twinsift.llm.quality import keep_good_documents
from twinsift.llm.recipe import (
    SCORE_THRESHOLD,
    train_corpus_quality_model,
    plan_source_mix,
)
from twinsift.llm.words import word_count
from twinsift.session import session_builder
from twinsift.sources.files import join_path
from twinsift.sources.scratch import scratch_folder, temporary_tables
from twinsift.sources.stored_table import StoredTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is scored as empty text."""
    return keep_good_documents(
        docs, train_corpus_quality_model(spark, sf_dir), SCORE_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest ID in each cluster.

    Rows with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and update ``n_chars``.

    Documents that lose all their words as a result are dropped.
    """
    deduped_df = remove_duplicate_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.expr("if(removed_chars > 0, length(text), row.n_chars)")
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return (
        deduped_df.where(r"removed_chars = 0 OR text RLIKE '\\S'")
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target word count."""
    plan_df = plan_source_mix(
        docs.select("doc_id", "source", F.struct("*").alias("row")),
        word_count("row.text"),
    )
    return mixing.apply_mix(plan_df).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``token_ids`` and a token count. Null or empty text yields no tokens."""
    return unigram.tokenize(docs, unigram.load_model()).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing their output to a scratch folder on shared storage."""
    return run_pipeline(spark, sf_dir, scratch_folder(spark, "pipeline"))


def run_pipeline(
    spark: SparkSession, corpus_folder: str, output_folder: str
) -> DataFrame:
    """Write each stage's output to a Parquet folder named after the stage, and return the final output.

    Completed stages are skipped, so calling this again resumes an interrupted run. Use a new output folder if the
    corpus has changed.
    """
    docs = read_corpus_table(spark, corpus_folder, "documents")
    for name, stage in STAGES:
        stage_table = StoredTable(spark, join_path(output_folder, name))
        if stage_table.version() is None:
            with temporary_tables():
                stage_table.replace(stage(spark, docs, corpus_folder))
        docs = stage_table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_folder", help="gets one Parquet folder per stage")
    run_pipeline(
        session_builder("corpus-pipeline").getOrCreate(), **vars(parser.parse_args())
    )
