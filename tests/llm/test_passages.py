"""Tests for passage deduplication against a brute-force comparison of all paragraphs and word windows."""

from __future__ import annotations

import random
import re
from itertools import combinations

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edited,
    jaccard,
    random_text,
    get_shingles,
    find_component_roots,
    split_words,
)
from tests.support import assert_rows, create_df
from twinsift.llm.minhash import MinHashConfig
from twinsift.llm.passages import remove_duplicate_passages


def brute_force_remove_passages(
    rows: list[tuple[int, str]], min_words: int, config: MinHashConfig
) -> list[tuple[int, str]]:
    removed_offsets = {doc_id: set() for doc_id, _ in rows}
    paragraphs = {
        (doc_id, *line.span()): get_shingles(line[0], config.shingle_words)
        for doc_id, text in rows
        for line in re.finditer(r"[^\n]+\n?", text)
        if len(split_words(line[0])) >= min_words
    }
    pairs = combinations(paragraphs, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if jaccard(paragraphs[a], paragraphs[b]) >= config.exact_threshold
    ]
    for (doc_id, start, end), root in find_component_roots(paragraphs, edges).items():
        if root[0] < doc_id:
            removed_offsets[doc_id].update(range(start, end))

    first_doc_by_window = {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        starts = [word.start() for word in re.finditer(r"\S+", text)] + [len(text)]
        for index in range(len(words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[index : index + min_words]), doc_id
                )
                < doc_id
            ):
                removed_offsets[doc_id].update(
                    range(starts[index], starts[index + min_words])
                )
    return [
        (
            doc_id,
            "".join(
                char
                for offset, char in enumerate(text)
                if offset not in removed_offsets[doc_id]
            ),
        )
        for doc_id, text in rows
    ]


def test_passage_removal_matches_brute_force(spark, small_batches):
    rng = random.Random(0)
    passages = [random_text(seed, 5 + 2 * seed) for seed in range(25)]

    def make_fragment(seed: int) -> str:
        passage = rng.choice(passages)
        return rng.choice(
            [
                passage,
                passage.upper(),
                edited(passage, seed, 1),
                random_text(seed, 15),
                "ha " * (seed % 30),
            ]
        )

    def make_document(seed: int) -> str:
        return "".join(
            make_fragment(seed + index) + rng.choice([" ", "\n", "\n\n", "\t "])
            for index in range(5)
        )

    rows = [(50 - doc_id, make_document(1_000 + 10 * doc_id)) for doc_id in range(100)]
    config = MinHashConfig(shingle_words=2)
    deduplicated_df = remove_duplicate_passages(
        create_df(spark, DOCUMENTS_SCHEMA, rows), 12, config
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        brute_force_remove_passages(rows, 12, config),
    )


def test_removes_only_cross_document_duplicates_meeting_min_length(
    spark, small_batches
):
    paragraph = random_text(1, 90)
    passage = random_text(2, 50)
    too_short = random_text(3, 49)
    intra_doc_duplicate = random_text(4, 60)
    long_text = random_text(5, 100_000)
    words = paragraph.split()
    reworded = " ".join([*words[:45], "otherwise", *words[46:]])
    source_text = f"{paragraph}\nAlpha {passage} beta {too_short} gamma {long_text}"
    cases = [
        (1, source_text, source_text),
        (1, source_text, source_text),
        (2, f"Título\n{reworded}\nEnd", "Título\nEnd"),
        (
            3,
            f"{random_text(6, 200)} {passage} {random_text(7, 200)}",
            f"{random_text(6, 200)} {random_text(7, 200)}",
        ),
        (3, "Another text under one id", "Another text under one id"),
        (4, f"Only {too_short} here", f"Only {too_short} here"),
        (
            5,
            f"{intra_doc_duplicate}\n{intra_doc_duplicate}",
            f"{intra_doc_duplicate}\n{intra_doc_duplicate}",
        ),
        (6, long_text, ""),
        (6, long_text, ""),
        (7, None, None),
        (8, "", ""),
        (None, paragraph, paragraph),
    ]
    documents_df = create_df(spark, DOCUMENTS_SCHEMA, [row[:2] for row in cases])
    documents_df = documents_df.selectExpr(
        "'own' AS spans", "1 AS row", "2 AS `a.b`", "*", "3 AS removed_chars"
    )
    deduplicated_df = remove_duplicate_passages(documents_df)
    assert_rows(
        deduplicated_df.drop("removed_spans"),
        [
            ("own", 1, 2, doc_id, new, len(old or "") - len(new or ""))
            for doc_id, old, new in cases
        ],
    )
    assert_rows(
        deduplicated_df.where("doc_id = 2").select("removed_spans"),
        [([(8, 8 + len(reworded.encode()) + 1)],)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_passages(create_df(spark, DOCUMENTS_SCHEMA, [])).collect()
        == []
    )
