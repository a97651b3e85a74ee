"""Predefined jobs that run on a corpus folder with production parameters."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.llm import quality, recipe, toxicity, unigram
from twinsift.llm.corpus import read_corpus_table
from twinsift.llm.embedding_duplicates import cluster_embeddings
from twinsift.llm.minhash import MinHashConfig
from twinsift.llm.near_duplicates import cluster_near_duplicates
from twinsift.llm.passages import remove_duplicate_passages
from twinsift.llm.training import clean_labels
from twinsift.llm.words import word_count
from twinsift.sources.scratch import written


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that they decode to the original text."""
    model = unigram.load_model()
    tokenized = unigram.tokenize(read_corpus_table(spark, folder, "documents"), model)
    round_trip = unigram.decode_ids("token_ids", model) == F.coalesce("text", F.lit(""))
    return tokenized.select(
        "doc_id", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    score = quality.quality_score(
        "text", recipe.train_corpus_quality_model(spark, folder)
    )
    return _score_holdout(
        read_corpus_table(spark, folder, "documents"),
        recipe.is_quality_holdout(),
        score,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic.

    Only toxic labels provide labelled training examples. The other labels are used only to estimate the class prior.
    """
    documents = read_corpus_table(spark, folder, "documents")
    is_holdout = recipe.is_toxicity_holdout()
    labels = clean_labels(
        read_corpus_table(spark, folder, "labels").where(~is_holdout), "toxic"
    )
    [prior] = labels.selectExpr(
        "(coalesce(sum(label), 0) + 0.1D) / (count(*) + 1)"
    ).first()
    model = toxicity.train_toxicity_model(documents, labels.where("label = 1"), prior)
    return _score_holdout(documents, is_holdout, toxicity.toxicity_score("text", model))


def _score_holdout(
    documents: DataFrame, is_holdout: Column, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.SCORE_THRESHOLD).cast("int")
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document, and report what was removed."""
    return remove_duplicate_passages(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_corpus_table(spark, folder, "documents"),
        MinHashConfig(shingle_words=3, threshold=0.85),
    )


_REACH = """reach AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
    lowest AS (SELECT a, min(b) AS b FROM reach GROUP BY a)"""
NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""WITH RECURSIVE
    split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([words[i + 1:i + 3] FOR i IN range(greatest(len(words) - 2, 1))]) AS shingle
        FROM split WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT l.doc_id AS a, r.doc_id AS b FROM sized l JOIN sized r USING (shingle)
        GROUP BY a, b, l.size, r.size HAVING 100 * count(*) >= 85 * (l.size + r.size - count(*))),
    {_REACH}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
    least(doc_id, b) AS component_id, doc_id = component_id AS kept
FROM documents d LEFT JOIN lowest ON a = doc_id"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of words that each document contributes to the source mix."""
    documents = read_corpus_table(spark, folder, "documents")
    word_counts = written(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = recipe.plan_source_mix(word_counts, F.col("size"))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings by linking pairs with a cosine similarity of at least 0.95."""
    return cluster_embeddings(
        read_corpus_table(spark, folder, "embeddings"), min_cosine=0.95
    )


NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""WITH RECURSIVE
    usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND [x FOR x IN embedding IF x != 0] != []),
    links AS (
        SELECT l.vec_id AS a, r.vec_id AS b FROM usable l JOIN usable r ON len(l.vector) = len(r.vector)
        WHERE a != b AND list_cosine_similarity(l.vector, r.vector) >= 0.95),
    {_REACH}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    least(vec_id, b) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN lowest ON a = vec_id"""
