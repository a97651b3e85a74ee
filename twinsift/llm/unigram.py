"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Each text is segmented into the pieces with the highest total log score. Texts are not normalised, and
out-of-vocabulary characters use byte fallback, so encoding is lossless.

A piece cannot span a byte pair that occurs nowhere in the vocabulary. Texts are split at these boundaries into
pre-tokens (mostly words), and each distinct pre-token in a batch is segmented once.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.llm.arrays import Ragged, ranges
from twinsift.llm.batches import map_text_batches, iter_batch_slices, iter_text_batches
from twinsift.llm.double_array import DoubleArrayTrie

SPACE_MARKER = "\u2581"
DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's surface form for an unknown piece, and its penalty relative to the lowest-scoring known piece.
_UNKNOWN_SURFACE = " \u2047 ".encode()
_UNKNOWN_PENALTY = 10.0
_SPACE = ord(" ")
# Larger text batches deduplicate more pre-tokens. The lattice needs 100 bytes per input byte, so it uses smaller ones.
_TEXT_BYTES, _LATTICE_BYTES = 1 << 21, 1 << 16
_LONG_UNIT_BYTES = 1 << 9


class _LatticeEdges(NamedTuple):
    """Candidate pieces and the byte spans they cover."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class UnigramModel:
    """A unigram vocabulary of pieces and their log scores.

    ``surfaces`` holds the bytes for each id, followed by those for an unknown id. ``separable[256 * a + b]`` is true
    if byte ``b`` never follows byte ``a`` within a piece or a character.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: Ragged
    separable: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[str | None], scores: Sequence[float]) -> UnigramModel:
        """Build a model from pieces in id order. ``<0x00>`` to ``<0xFF>`` are required; None marks a control piece."""
        byte_pieces = {f"<0x{byte:02X}>": bytes([byte]) for byte in range(256)}
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if not byte_pieces.keys() <= ids.keys():
            raise ValueError("The vocabulary needs a piece for each of the 256 bytes")
        surfaces = [
            byte_pieces.get(piece) or (piece or "").replace(SPACE_MARKER, " ").encode()
            for piece in pieces
        ]
        surface_to_id = {
            surfaces[i]: i
            for piece, i in ids.items()
            if piece and piece not in byte_pieces
        }
        separable = np.tile(_is_char_start(np.arange(256)), 256)
        separable[
            [256 * a + b for surface in surface_to_id for a, b in pairwise(surface)]
        ] = False
        return cls(
            DoubleArrayTrie.of(surface_to_id),
            np.asarray(scores, np.float64),
            np.array([ids[piece] for piece in byte_pieces], np.int32),
            Ragged.of_texts(pa.array([*surfaces, _UNKNOWN_SURFACE])),
            separable,
        )

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return len(self.scores)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each UTF-8 text as piece ids. As in SentencePiece, non-empty texts are prefixed with a space."""
        non_empty = texts.lengths > 0
        prefixed = Ragged.of_lengths(
            np.insert(texts.values, texts.offsets[:-1][non_empty], _SPACE),
            texts.lengths + non_empty,
        )
        is_boundary = np.zeros(len(prefixed.values) + 1, bool)
        is_boundary[1:-1] = self.separable[
            prefixed.values[:-1].astype(np.uint16) << 8 | prefixed.values[1:]
        ]
        is_boundary[prefixed.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = pc.dictionary_encode(
            Ragged(prefixed.values, boundaries).as_binary()
        )
        segmentations = Ragged.joined(
            map(self._segment, iter_text_batches(pretokens.dictionary, _LATTICE_BYTES))
        )
        ids = segmentations.take(pretokens.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, prefixed.offsets)]
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of ids to bytes, stripping the space prefix added during encoding."""
        surface_ids = np.where(
            (ids.values >= 0) & (ids.values < self.size), ids.values, self.size
        )
        surfaces = self.surfaces.take(surface_ids)
        texts = Ragged(surfaces.values, surfaces.offsets[ids.offsets])
        has_prefix = (texts.lengths > 0) & (
            np.append(texts.values, 0)[texts.offsets[:-1]] == _SPACE
        )
        return Ragged.of_lengths(
            np.delete(texts.values, texts.offsets[:-1][has_prefix]),
            texts.lengths - has_prefix,
        )

    def _segment(self, pretokens: Ragged) -> Ragged:
        """Find the best segmentation of each pre-token, processing short ones as a batch and long ones individually."""
        is_long = pretokens.lengths > _LONG_UNIT_BYTES
        short_rows = np.flatnonzero(~is_long)
        long_rows = np.flatnonzero(is_long)
        ids = [
            self._viterbi_side_by_side(pretokens.take(short_rows)),
            *(self._viterbi(pretokens[row]) for row in long_rows),
        ]
        return Ragged.joined(ids).take(
            np.argsort(np.concatenate([short_rows, long_rows]), kind="stable")
        )

    def _viterbi(self, pretoken: np.ndarray) -> Ragged:
        """Return a pre-token's highest-scoring segmentation as a single row. Ties prefer the longer final piece."""
        best_scores = array("d", [0.0]) + array("d", [-math.inf]) * len(pretoken)
        last_piece = array("i", [0]) * (len(pretoken) + 1)
        lengths = self.surfaces.lengths
        for chunk_start, chunk_end in pairwise(
            [*np.flatnonzero(_is_char_start(pretoken))[::_LATTICE_BYTES], len(pretoken)]
        ):
            chunk = pretoken[chunk_start : chunk_end + lengths.max()]
            edges = self._lattice(Ragged.of_lengths(chunk, [len(chunk)]))
            order = np.argsort(edges.starts, kind="stable")[
                : np.count_nonzero(edges.starts < chunk_end - chunk_start)
            ]
            columns = (
                edges.starts + chunk_start,
                edges.ends + chunk_start,
                edges.ids,
                edges.scores,
            )
            for start, end, piece, score in zip(
                *(column[order].tolist() for column in columns)
            ):
                if best_scores[start] + score > best_scores[end]:
                    best_scores[end], last_piece[end] = (
                        best_scores[start] + score,
                        piece,
                    )

        pieces, end = array("i"), len(pretoken)
        while end:
            pieces.append(last_piece[end])
            end -= lengths.item(pieces[-1])
        return Ragged.of_lengths(np.array(pieces)[::-1], [len(pieces)])

    def _viterbi_side_by_side(self, pretokens: Ragged) -> Ragged:
        """Run a vectorised Viterbi search over a batch of pre-tokens, advancing all of them one position per step."""
        edges = self._lattice(pretokens)
        size = len(pretokens.values)
        depths = np.append(ranges(0, pretokens.lengths), 0).astype(np.uint16)
        edge_depths = depths.take(edges.starts)
        edges_by_depth = Ragged.of_lengths(
            np.argsort(edge_depths, kind="stable"), np.bincount(edge_depths)
        )

        best_scores = np.full(size + 1, -np.inf)
        backpointers = np.zeros(size + 1, np.int64)
        for depth in range(len(edges_by_depth)):
            edge_indices = edges_by_depth[depth]
            ends = edges.ends.take(edge_indices)
            totals = edges.scores.take(edge_indices) + (
                best_scores.take(edges.starts.take(edge_indices)) if depth else 0.0
            )
            improved = np.flatnonzero(totals > best_scores.take(ends))
            ends = ends.take(improved)
            best_scores[ends], backpointers[ends] = totals.take(
                improved
            ), edge_indices.take(improved)

        on_path = np.zeros(size + 1, bool)
        positions = pretokens.offsets[1:]
        while len(positions):
            on_path[positions] = True
            positions = edges.starts.take(backpointers.take(positions))
            positions = positions[depths.take(positions) > 0]
        path = backpointers[on_path]
        return Ragged(
            edges.ids[path], np.searchsorted(edges.starts[path], pretokens.offsets)
        )

    def _lattice(self, pretokens: Ragged) -> _LatticeEdges:
        """Build an edge for every piece match, plus byte fallback edges for out-of-vocabulary characters."""
        data = pretokens.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[pretokens.offsets] = True
        is_char_start = _is_char_start(data) | is_boundary[:-1]
        char_starts = np.flatnonzero(is_char_start)
        char_widths = np.diff(char_starts, append=len(data))
        unmatched_widths = np.zeros(len(data), np.int32)
        unmatched_widths[char_starts] = char_widths

        edge_groups = []
        for length, starts, ids in self.trie.matches(data, char_starts, is_boundary):
            edge_groups.append((starts, starts + length, ids, self.scores.take(ids)))
            unmatched_widths[starts[unmatched_widths.take(starts) == length]] = 0
        starts = np.flatnonzero(
            np.repeat(unmatched_widths[char_starts] > 0, char_widths)
        )
        penalties = is_char_start[starts] * (self.scores.min() - _UNKNOWN_PENALTY)
        edge_groups.append((starts, starts + 1, self.byte_ids[data[starts]], penalties))
        return _LatticeEdges(*map(np.concatenate, zip(*edge_groups)))


def _is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not UTF-8 continuation bytes."""
    return data & 0xC0 != 0x80


def read_vocabulary(path: str) -> tuple[list[str | None], np.ndarray]:
    """Read the pieces and log scores from a SentencePiece model file.

    BPE models store merge ranks instead of log scores, so their pieces are assigned Zipfian log probabilities
    based on their position in the file.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special_checks = (model.is_control, model.is_unused, model.is_unknown)
    pieces = [
        (
            None
            if any(is_special(i) for is_special in special_checks)
            else model.id_to_piece(i)
        )
        for i in ids
    ]
    scores = np.array([model.get_score(i) for i in ids], np.float32)
    if np.array_equal(scores, np.round(scores)):
        frequencies = 1 / np.arange(1, len(pieces) + 1)
        scores = np.log(frequencies / frequencies.sum()).astype(np.float32)
    return pieces, scores


def load_model(path: str | None = None) -> UnigramModel:
    """Load a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` under ``$TOKENIZER_DIR``."""
    return UnigramModel.of(
        *read_vocabulary(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
    )


def encode_text(text: Column | str, model: UnigramModel) -> Column:
    """Encode a text column as piece ids without truncation. Null and empty texts produce an empty array."""

    def encode_pieces(texts: Ragged) -> pa.Array:
        return model.encode(texts).as_lists()

    return map_text_batches(encode_pieces, text, "array<int>", _TEXT_BYTES)


def decode_ids(ids: Column | str, model: UnigramModel) -> Column:
    """Decode a column of piece ids to text.

    Null arrays and control pieces decode to an empty string. Null and out-of-vocabulary ids decode to a double
    question mark, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """

    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        texts = []
        for batch_slice in iter_batch_slices(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), _LATTICE_BYTES
        ):
            decoded_bytes = model.decode(
                Ragged.of_lists(id_lists[batch_slice], -1)
            ).as_binary()
            texts.append(
                pa.array(
                    [
                        text.decode(errors="replace")
                        for text in decoded_bytes.to_pylist()
                    ],
                    pa.string(),
                )
            )
        return pa.concat_arrays(texts)

    # If the output of ``encode_text`` were passed in directly, Spark would fuse the two UDFs and encode twice.
    return F.arrow_udf(decode_pieces, "string")(
        F.coalesce(ids, F.array()).cast("array<int>")
    )


def tokenize(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Tokenize the ``text`` column, adding or replacing ``token_ids`` and ``n_tokens``.

    Rows are encoded independently without a shuffle. Duplicate rows are preserved, empty input gives empty output,
    and null and empty texts produce no tokens.
    """
    return documents.withColumn("token_ids", encode_text("text", model)).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )
