"""Extract, merge and remove text spans defined by ``start`` and ``end`` UTF-8 byte offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.sources.scratch import written

# Composite key for a text. The version distinguishes different texts that share a doc_id.
TEXT_KEY = ["doc_id", "version"]
KEY_AND_BYTES_EXPRS = [
    "doc_id",
    "hash(string(text)) AS version",
    "binary(string(text)) AS bytes",
]


def with_span_text(spans: DataFrame, documents: DataFrame) -> DataFrame:
    """Add a ``text`` column with each span's content. Each document is read once, regardless of its span count."""
    grouped_spans = written(
        spans.groupBy(TEXT_KEY).agg(F.expr("collect_list(struct(start, end)) AS spans"))
    )
    span_expr = "struct(span.start, span.end, string(substring(bytes, span.start + 1, span.end - span.start)) AS text)"
    joined = null_safe_lookup(
        documents.selectExpr(KEY_AND_BYTES_EXPRS),
        broadcast_if_small(grouped_spans),
        TEXT_KEY,
        "inner",
    )
    return joined.selectExpr(
        *TEXT_KEY, f"inline(transform(spans, span -> {span_expr}))"
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted ``spans`` array."""
    bounds = spans.groupBy(TEXT_KEY).agg(
        F.expr("sort_array(collect_list(start)) AS starts"),
        F.expr("sort_array(collect_list(end)) AS ends"),
    )
    # With starts and ends sorted independently, there is a gap wherever an end is less than the next start.
    merged_starts = (
        "filter(starts, (start, place) -> coalesce(get(ends, place - 1) < start, true))"
    )
    merged_ends = (
        "filter(ends, (end, place) -> coalesce(end < get(starts, place + 1), true))"
    )
    spans = f"zip_with({merged_starts}, {merged_ends}, (a, b) -> struct(a AS start, b AS end))"
    return bounds.selectExpr(*TEXT_KEY, f"{spans} AS spans")


def remove_spans_sql(text_bytes: str, spans: str) -> str:
    """Build a SQL expression for the text left after removing already merged ``spans`` from ``text_bytes``."""
    segment_start = f"coalesce(get({spans}, place - 1).end, 0)"
    segment_end = f"coalesce(get({spans}, place).start, length({text_bytes}))"
    segment = f"string(substring({text_bytes}, {segment_start} + 1, {segment_end} - {segment_start}))"
    return f"array_join(transform(sequence(0, size({spans})), place -> {segment}), '')"
