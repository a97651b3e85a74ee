"""Strategies for partitioning a job's tables by key, so a batch reads and rewrites only the buckets for its keys.

Aim for a few hundred megabytes per bucket. The strategy cannot be changed after a job's first run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from twinsift.functions.names import quote_identifiers, quote_identifier


@dataclass(frozen=True)
class HashBucketing:
    """Hash-partitions rows into a fixed number of evenly sized buckets.

    Works with any key. Partition pruning is effective when a batch has fewer keys than there are buckets.
    """

    count: int = 16

    @property
    def column(self) -> str:
        """The name of the partition column."""
        return f"key_hash_mod_{self.count}"

    def of(self, keys: Sequence[str]) -> str:
        """Return the SQL select expression for the partition column."""
        return f"pmod(xxhash64({', '.join(quote_identifiers(keys))}), {self.count}) AS {self.column}"


@dataclass(frozen=True)
class RangeBucketing:
    """Range-partitions rows by the first key column, which must be an integer.

    Partition pruning is effective at any batch size if changes are concentrated in recent IDs.
    """

    width: int

    @property
    def column(self) -> str:
        """The name of the partition column."""
        return f"key_div_{self.width}"

    def of(self, keys: Sequence[str]) -> str:
        """Return the SQL select expression for the partition column."""
        return f"{quote_identifier(keys[0])} div {self.width} AS {self.column}"


BucketingStrategy = HashBucketing | RangeBucketing
