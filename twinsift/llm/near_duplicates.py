"""Near-duplicate document clustering using min-max hashing, with candidates verified on their full shingle sets."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.llm.arrays import Ragged
from twinsift.llm.batches import map_text_batches
from twinsift.llm.minhash import SKETCH_FIELDS, MinHashConfig
from twinsift.llm.set_clusters import BLOCK_MEMBERS, cluster_sets
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.sources.scratch import written


def cluster_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts that are null or
    contain no words have no shingles and are never linked. A text shorter than a shingle counts as one shingle, and
    long texts are not truncated. Rows with the same id are treated as one document and kept or dropped together. A row
    with a null id has no links or component and is kept. Extra columns are ignored, and empty input produces empty
    output.
    """

    def sketch_documents(texts: Ragged) -> pa.Array:
        return pa.record_batch(config.sketches(config.sets_of(texts))).to_struct_array()

    def lookup_texts(ids: DataFrame) -> DataFrame:
        return null_safe_lookup(
            texts, broadcast_if_small(written(ids)), ["id"], "left_semi"
        ).distinct()

    texts = documents.selectExpr("doc_id AS id", "string(text) AS text")
    sketch = map_text_batches(sketch_documents, "text", f"struct<{SKETCH_FIELDS}>")
    sketches = written(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    return null_safe_lookup(
        sketches, cluster_sets(sketches, lookup_texts, config, block_members), ["id"]
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their original columns."""
    duplicate_ids = written(
        cluster_near_duplicates(documents, config).where("NOT kept").select("doc_id")
    )
    return documents.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").to(
        documents.schema
    )
