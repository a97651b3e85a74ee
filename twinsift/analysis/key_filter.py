"""A Bloom filter of one side's keys, small enough to send to the system that holds the other side.

The filter is a table with one row per 512-bit block. It is built by aggregation and probed by a join, so unlike
Spark's built-in filter it never has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.digests import DIGEST_COLUMNS, digest_select_exprs
from twinsift.functions.names import (
    all_not_null,
    quote_identifiers,
    exprs,
    working_name,
)

_WORDS = [working_name(f"word_{index}") for index in range(8)]
_BLOCK = working_name("block")
_BLOCK_COUNT = working_name("block_count")
_BLOCK_HASH, _BIT_HASH = DIGEST_COLUMNS
# A key sets one bit in each word of its block, selected by six bits of its hash.
_KEY_BITS = {
    word: f"shiftleft(1L, int(shiftright({_BIT_HASH}, {6 * index}) & 63))"
    for index, word in enumerate(_WORDS)
}


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], bits_per_key: int = 16
) -> DataFrame:
    """Build a Bloom filter of the non-null keys. At 16 bits per key, the false positive rate is about 0.1%."""
    hashed_df = df.where(all_not_null(keys)).selectExpr(
        *digest_select_exprs(df.schema, keys)
    )
    approx_key_count = hashed_df.agg(F.approx_count_distinct(_BLOCK_HASH)).first()[0]
    num_blocks = max(math.ceil(approx_key_count * bits_per_key / (64 * len(_WORDS))), 1)
    word_exprs = (f"bit_or({mask}) AS {word}" for word, mask in _KEY_BITS.items())
    block_index = F.expr(f"pmod({_BLOCK_HASH}, {num_blocks}L) AS {_BLOCK}")
    return hashed_df.groupBy(block_index).agg(
        *exprs(*word_exprs, f"{num_blocks}L AS {_BLOCK_COUNT}")
    )


def find_keys_not_in_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter_df: DataFrame
) -> DataFrame:
    """Return the non-null keys that are definitely not in the Bloom filter, with their ``row_count`` in ``df``.

    The key columns must have the same types as when the filter was built.
    """
    block_count_row = bloom_filter_df.select(_BLOCK_COUNT).first()
    num_blocks = block_count_row[0] if block_count_row else 1
    any_bit_unset = " OR ".join(
        f"coalesce({word}, 0) & {mask} = 0" for word, mask in _KEY_BITS.items()
    )
    return (
        df.where(all_not_null(keys))
        .groupBy(quote_identifiers(keys))
        .agg(*exprs("count(*) AS row_count", *digest_select_exprs(df.schema, keys)))
        .withColumn(_BLOCK, F.expr(f"pmod({_BLOCK_HASH}, {num_blocks}L)"))
        .join(bloom_filter_df, _BLOCK, "left")
        .where(any_bit_unset)
        .select(*quote_identifiers(keys), "row_count")
    )
