"""Deduplicate passages across documents, keeping each passage only in the first document that contains it.

Paragraphs (lines) are sketched by MinHash with bands tuned for high recall. Candidates are verified by their exact
Jaccard similarity and clustered by connected components. This detects edited copies of a paragraph, but not a passage
embedded in a longer one; those are handled by a subsequent exact-match pass in ``word_windows``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifier
from twinsift.llm.arrays import Ragged, build_struct_list_array
from twinsift.llm.batches import map_text_batches
from twinsift.llm.minhash import SKETCH_FIELDS, MinHashConfig
from twinsift.llm.set_clusters import cluster_sets
from twinsift.llm.spans import (
    KEY_AND_BYTES_EXPRS,
    TEXT_KEY,
    merge_spans,
    remove_spans_sql,
    with_span_text,
)
from twinsift.llm.word_windows import find_duplicate_windows
from twinsift.llm.words import shingle_sets, word_hashes
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.sources.scratch import temporary_tables, written

MIN_WORDS = 50
# Paragraphs far outnumber documents, so use fewer and shorter bands: 14 bands of 4 rows.
PARAGRAPH_SIMILARITY = MinHashConfig(permutations=28, max_miss=1e-3)


def find_duplicate_paragraphs(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    config: MinHashConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Return the spans of paragraphs of at least ``min_words`` whose cluster root is in a document with a smaller id.

    The ``kept_in`` column holds that document's id.
    """

    def sketch_paragraphs(texts: Ragged) -> pa.Array:
        lines = Ragged(
            texts.values,
            np.union1d(texts.offsets, np.flatnonzero(texts.values == ord("\n")) + 1),
        )
        words = word_hashes(lines)
        eligible_lines = np.flatnonzero(words.lengths >= min_words)
        starts = Ragged(
            lines.offsets[eligible_lines],
            np.searchsorted(lines.offsets[eligible_lines], texts.offsets),
        )
        text_offsets = texts.offsets[starts.owners]
        return build_struct_list_array(
            starts.offsets,
            start=(starts.values - text_offsets).astype(np.int32),
            end=(lines.offsets[eligible_lines + 1] - text_offsets).astype(np.int32),
            **config.sketches(
                shingle_sets(words.take(eligible_lines), config.shingle_words)
            ),
        )

    def lookup_texts(ids: DataFrame) -> DataFrame:
        return (
            with_span_text(ids.select("id.*"), documents)
            .select(paragraph_id, "text")
            .distinct()
        )

    paragraph_id = F.struct(*TEXT_KEY, "start", "end").alias("id")
    sketch_array = map_text_batches(
        sketch_paragraphs,
        "bytes",
        f"array<struct<start: int, end: int, {SKETCH_FIELDS}>>",
    )
    paragraphs = (
        documents.selectExpr(KEY_AND_BYTES_EXPRS)
        .where("doc_id IS NOT NULL")
        .select(*TEXT_KEY, F.inline(sketch_array))
    )
    sketches = written(
        paragraphs.select(paragraph_id, "size", "address", "check", "bands")
    )
    clusters = cluster_sets(sketches, lookup_texts, config)
    return clusters.where("root.doc_id < id.doc_id").selectExpr(
        "id.*", "root.doc_id AS kept_in"
    )


def remove_duplicate_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    config: MinHashConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Remove passages of at least ``min_words`` from ``text`` if they occur in a document with a smaller ``doc_id``.

    This covers near-duplicate paragraphs and exact word sequences at any position. Whitespace following a passage is
    removed with it. ``removed_spans`` lists the removed byte ranges of the original text and ``removed_chars`` counts
    their code points. Both replace any existing columns with those names; all other columns are unchanged.

    All rows are preserved, even if their text becomes empty. Null, empty and short texts and rows with a null id are
    unchanged. Rows with the same id are treated as one document, and passages repeated only within a document are
    kept. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word")
    with temporary_tables() as persist:
        paragraph_spans = persist(
            find_duplicate_paragraphs(documents, min_words, config).drop("kept_in")
        )
    with temporary_tables() as persist:
        merged_spans = persist(
            merge_spans(
                paragraph_spans.unionByName(
                    find_duplicate_windows(documents, min_words)
                )
            )
        )

    keyed_rows = documents.selectExpr("struct(*) AS row", *KEY_AND_BYTES_EXPRS)
    deduplicated = null_safe_lookup(
        keyed_rows, broadcast_if_small(merged_spans), TEXT_KEY
    ).selectExpr(
        "row",
        "spans",
        f"if(spans IS NULL, string(row.text), {remove_spans_sql('bytes', 'spans')}) AS text",
    )
    input_cols = documents.drop("removed_spans", "removed_chars").columns
    return deduplicated.selectExpr(
        *(
            "text" if name.lower() == "text" else f"row.{quote_identifier(name)}"
            for name in input_cols
        ),
        "coalesce(spans, array()) AS removed_spans",
        "bigint(if(spans IS NULL, 0, length(row.text) - length(text))) AS removed_chars",
    )
