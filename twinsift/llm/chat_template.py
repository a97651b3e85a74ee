"""The chat template ``<turn>role<text>content</turn>``, with escaping to prevent marker injection."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from twinsift.llm.arrays import Ragged, ranges
from twinsift.llm.unigram import UnigramModel

MARKERS = ("<turn>", "<text>", "</turn>")

_ESCAPE_PATTERN = re.compile(r"(?=\\)|(?<=<)(?=turn>|text>|/turn>)")
_TURN_PATTERN = re.compile("(.*?)".join(MARKERS), re.DOTALL)

Turn = tuple[str, str]


def escape_markers(text: str) -> str:
    """Escape text by doubling backslashes and inserting a backslash after the ``<`` of each marker."""
    return _ESCAPE_PATTERN.sub(r"\\", text) if "\\" in text or "<" in text else text


def unescaped(text: str) -> str:
    """Reverse ``escape_markers``."""
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into ``(role, text)`` turns."""
    return [
        (unescaped(role), unescaped(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


@dataclass(frozen=True)
class ChatTemplate:
    """Token-level chat template. The markers are special tokens using the three ids after the model's vocabulary."""

    model: UnigramModel
    learned_roles: tuple[str, ...] = ("assistant",)

    def encode(self, turns: Sequence[Turn]) -> tuple[Ragged, Ragged]:
        """Return each turn's token ids and a loss mask covering the text of roles in ``learned_roles``."""
        texts = pa.array(
            [escape_markers(field) for turn in turns for field in turn], pa.string()
        )
        fields = self.model.encode(Ragged.of_texts(texts))
        role_lengths = fields.lengths[::2]
        text_lengths = fields.lengths[1::2]
        marker_offsets = np.column_stack(
            [fields.offsets[:-1:2], fields.offsets[1::2], fields.offsets[2::2]]
        ).ravel()
        marker_ids = np.tile(self.model.size + np.arange(len(MARKERS)), len(turns))
        ids = Ragged.of_lengths(
            np.insert(fields.values, marker_offsets, marker_ids),
            role_lengths + text_lengths + len(MARKERS),
        )
        loss_lengths = text_lengths * np.array(
            [role in self.learned_roles for role, _ in turns], bool
        )
        loss_mask = np.zeros(len(ids.values), bool)
        loss_mask[ranges(ids.offsets[1:] - 1 - loss_lengths, loss_lengths)] = True
        return ids, Ragged(loss_mask, ids.offsets)

    def decode(self, ids: np.ndarray, loss_mask: np.ndarray) -> tuple[str, str]:
        """Decode token ids into the formatted conversation and the unescaped text selected by ``loss_mask``."""
        is_marker = ids >= self.model.size
        fields = Ragged(ids, np.append(np.flatnonzero(is_marker), len(ids)))

        def decode_fields(mask: np.ndarray) -> list[str]:
            return [
                field.decode()
                for field in self.model.decode(fields.keep(mask))
                .as_binary()
                .to_pylist()
            ]

        markers = (MARKERS[marker] for marker in ids[is_marker] - self.model.size)
        formatted = "".join(
            marker + field for marker, field in zip(markers, decode_fields(~is_marker))
        )
        return formatted, "".join(map(unescaped, decode_fields(loss_mask)))
