"""A double-array trie (Aoe, 1989) with prefix search vectorized over all positions in a text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_NONE = -1
# Nodes with multiple children search only this far back for free slots; single-child nodes fill the remaining gaps.
_SEARCHED_SLOTS = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Byte ``b`` transitions from ``node`` to ``base[node] + b`` if that slot's ``check`` is ``node``. The root is 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        base, check, value = {}, {}, {}
        allocator = _SlotAllocator()
        stack = [(0, 0, sorted(entries))] if entries else []
        while stack:
            node, depth, keys = stack.pop()
            if len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[node] = allocator.claim(list(children))
            for byte, child_keys in children.items():
                check[base[node] + byte] = node
                stack.append((base[node] + byte, depth + 1, child_keys))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(allocator.end + 256, default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, _NONE), to_dense(value, _NONE))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for all keys that match at any of ``starts``, by ascending length.

        Matches never cross a position where ``is_boundary`` is true. It must be true at the end of the data.
        """
        nodes, length = np.zeros(len(starts), np.int32), 0
        while len(starts):
            slots = self.base.take(nodes) + data[length:].take(starts)
            active = np.flatnonzero(self.check.take(slots) == nodes)
            starts = starts.take(active)
            nodes = slots.take(active)
            length = length + 1
            values = self.value.take(nodes)
            matched = np.flatnonzero(values != _NONE)
            yield length, starts.take(matched), values.take(matched)
            active = np.flatnonzero(~is_boundary[length:].take(starts))
            starts = starts.take(active)
            nodes = nodes.take(active)


class _SlotAllocator:
    """Tracks the occupied slots of a growing double array."""

    def __init__(self) -> None:
        self.end = 1
        self._taken = bytearray(b"\1")
        self._first_gap = 256

    def claim(self, labels: Sequence[int]) -> int:
        """Allocate a free slot for each label and return their common base. ``labels`` must be in ascending order."""
        occupied = self._taken
        occupied.extend(bytes(self.end + 768 - len(occupied)))
        self._first_gap = occupied.find(0, self._first_gap)
        slot = (
            self._first_gap
            if len(labels) == 1
            else max(self._first_gap, self.end - _SEARCHED_SLOTS)
        )
        while any(occupied[slot - labels[0] + label] for label in labels):
            slot = occupied.find(0, slot + 1)
        base = slot - labels[0]
        for label in labels:
            occupied[base + label] = 1
        self.end = max(self.end, base + labels[-1] + 1)
        return base
