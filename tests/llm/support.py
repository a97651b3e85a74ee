"""Synthetic text generators and brute-force reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction

import pyarrow as pa

from twinsift.llm.arrays import Ragged

DOCUMENTS_SCHEMA = "doc_id long, text string"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Sequences from different seeds share no word trigrams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(random_words(seed, count))


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(-1 - seed, num_edits),
    ):
        words[index] = f"{word}{seed}"
    return " ".join(words)


def to_ragged(texts: Sequence[str | None]) -> Ragged:
    """Convert strings to a ragged array of UTF-8 bytes."""
    return Ragged.of_texts(pa.array(texts, pa.string()))


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER_CASE))


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the distinct word shingles. A non-blank text with fewer than ``width`` words yields one shingle."""
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> Fraction:
    """Return the exact Jaccard similarity, or 0 if both sets are empty."""
    return Fraction(len(left & right), len(left | right) or 1)


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
