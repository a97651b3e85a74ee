"""Tests for the unigram tokenizer against exhaustive search and the SentencePiece library."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import DOCUMENTS_SCHEMA, random_text, to_ragged
from tests.support import assert_rows, get_final_plan, create_df
from twinsift.llm import unigram
from twinsift.llm.double_array import DoubleArrayTrie

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "tab\tline\r\n",
    "a▁b ▁",
    "<s> <0x41> <unk>",
    "\x00",
    "🦜 梦 𒀀",
]


@given(
    st.sets(st.binary(min_size=1, max_size=4) | st.sampled_from([b"a", b"ab", b"abc"])),
    st.binary(max_size=12),
)
def test_trie_matches_brute_force_substring_search(keys, noise):
    values = {key: value for value, key in enumerate(keys)}
    text = noise + b"".join(keys)
    boundary_mask = np.arange(len(text) + 1) == len(text)
    matches = DoubleArrayTrie.of(values).matches(
        np.frombuffer(text, np.uint8), np.arange(len(text)), boundary_mask
    )
    actual = {
        (start, length, value)
        for length, starts, ids in matches
        for start, value in zip(starts, ids)
    }
    assert actual == {
        (offset, len(key), values[key])
        for key in keys
        for offset in range(len(text))
        if text.startswith(key, offset)
    }


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.integers(-9, -1), max_size=14
    ),
    st.lists(st.text("abéz ", max_size=12), max_size=4),
)
def test_encode_finds_highest_scoring_segmentation(vocabulary, texts):
    scores = [0] * 256 + list(vocabulary.values())
    model = unigram.UnigramModel.of(BYTE_PIECES + list(vocabulary), scores)
    unknown_score = min(scores) - 10

    @cache
    def compute_best_score(suffix: str) -> float:
        candidates = {suffix[:1]: unknown_score} | vocabulary
        totals = (
            score + compute_best_score(suffix[len(piece) :])
            for piece, score in candidates.items()
            if suffix.startswith(piece)
        )
        return max(totals) if suffix else 0

    ids = model.encode(to_ragged(texts))
    assert model.decode(ids).as_binary().to_pylist() == [
        text.encode() for text in texts
    ]
    for index, text in enumerate(texts):
        total = sum(
            scores[piece] if piece >= 256 else unknown_score * (piece >> 6 != 2)
            for piece in ids[index].tolist()
        )
        assert total == compute_best_score(text and f" {text}".replace(" ", "▁"))


def test_long_unit_encoding_matches_batched_encoding(tokenizer, monkeypatch):
    texts = to_ragged(
        [
            "a" * 499,
            random_text(1, 60).replace(" ", ""),
            "=" * 100 + " " * 77 + "x",
            "привет" * 18,
            *EDGE_CASE_TEXTS,
        ]
    )
    batched_ids = tokenizer.encode(texts).as_lists()
    monkeypatch.setattr(unigram, "_LONG_UNIT_BYTES", 2)
    monkeypatch.setattr(unigram, "_LATTICE_BYTES", 7)
    assert tokenizer.encode(texts).as_lists() == batched_ids


def test_encoding_matches_sentencepiece(tokenizer):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    path = os.path.join(os.environ["TOKENIZER_DIR"], unigram.DEFAULT_MODEL)
    model = model_pb2.ModelProto.FromString(
        sentencepiece.SentencePieceProcessor(path).serialized_model_proto()
    )
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, tokenizer.scores):
        piece.score = score
    texts = [random_text(seed, 3) for seed in range(300)] + [
        text for text in EDGE_CASE_TEXTS if "▁" not in text
    ]
    expected = sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    ).encode(texts)
    assert tokenizer.encode(to_ragged(texts)).as_lists().to_pylist() == expected


def test_tokenization_round_trips_without_shuffle(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "same",
        "same",
        random_text(1, 500_000),
        "a" * 1_000_000,
        "梦" * 100_000,
    ]
    documents_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(None, text) for text in texts]
    ).selectExpr("*", "'x' AS token_ids")
    tokenized_df = unigram.tokenize(documents_df, tokenizer)
    assert tokenized_df.columns == ["doc_id", "text", "token_ids", "n_tokens"]
    decoded_df = tokenized_df.select(
        unigram.decode_ids("token_ids", tokenizer), tokenized_df.n_tokens > 0
    )
    assert_rows(decoded_df, [(text or "", bool(text)) for text in texts])
    assert "Exchange" not in get_final_plan(decoded_df)


def test_decode_handles_null_special_and_invalid_ids(spark, tokenizer):
    lead_byte_id = int(tokenizer.byte_ids[0xC3])
    ids_df = create_df(
        spark,
        "ids array<int>",
        [(None,), ([1, 2],), ([None],), ([10**6],), ([lead_byte_id],)],
    )
    assert_rows(
        ids_df.select(unigram.decode_ids("ids", tokenizer)),
        [("",), ("",), ("⁇ ",), ("⁇ ",), ("�",)],
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        unigram.tokenize(create_df(spark, DOCUMENTS_SCHEMA, []), tokenizer).collect()
        == []
    )


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="256 bytes"):
        unigram.UnigramModel.of(["a"], [-1.0])
