"""Ragged arrays that store texts or lists in a flat numpy array, and vectorized 64-bit hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Split flat values into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Ragged:
        """Build one row of UTF-8 bytes per text. Nulls become empty rows."""
        _, offsets, data = (
            texts := texts.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array, fill_value) -> Ragged:
        """Build one row per list, replacing null elements with ``fill_value``. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(
            lists.flatten().fill_null(fill_value).to_numpy(zero_copy_only=False),
            lengths,
        )

    @classmethod
    def joined(cls, arrays: Iterable[Ragged]) -> Ragged:
        """Concatenate one or more ragged arrays along the row axis."""
        values, lengths = zip(*((array.values, array.lengths) for array in arrays))
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self, start: int, end: int) -> Ragged:
        """Slice rows ``[start, end)`` without copying their values."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged.of_lengths(self.values[ranges(starts, lengths)], lengths)

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> Ragged:
        """Return each row deduplicated and sorted in ascending order."""
        values = self.values.copy()
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(values, self.offsets).keep(is_first[:-1])

    def first_occurrences(self) -> np.ndarray:
        """Return the sorted flat indices of each value's first occurrence per row. Values must be 64-bit hashes."""
        codes = pc.dictionary_encode(
            self.values + mixed(self.owners.astype(np.uint64))
        ).indices.to_numpy()
        return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))

    def sums(self) -> np.ndarray:
        """Sum each row of integers in their own dtype, wrapping on overflow."""
        prefix_sums = np.zeros(len(self.values) + 1, self.values.dtype)
        np.cumsum(self.values, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets])

    def as_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def as_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def build_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow ``list<struct>`` array from row offsets and the flat values of each field."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.record_batch(fields).to_struct_array()
    )


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def sliding_window_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window in about log2(window_size) passes. ``combine`` may receive overlapping spans."""
    covered = 1
    while step := min(covered, window_size - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    for shift, multiplier in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def pack_prefixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[sizes]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a non-cryptographic 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    block_indices = ranges(0, block_counts)
    block_starts = np.repeat(starts, block_counts) + (block_indices << 3)
    blocks = pack_prefixes(
        data, block_starts, np.minimum(np.repeat(ends, block_counts) - block_starts, 8)
    )
    blocks += block_indices.view(np.uint64) * _GOLDEN
    return (
        Ragged.of_lengths(mixed(blocks), block_counts).sums()
        + lengths.astype(np.uint64) * _MIX_FIRST
    )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the given pairs and return each row's root, the lowest index in its component. May mutate ``roots``."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
