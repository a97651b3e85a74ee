"""Exact similarity join of the two sides by edit distance.

Each left string is split into ``max_edits + 1`` segments, so any matching right string contains at least one segment
unchanged, near its original position (Li et al., "Pass-Join", 2011). Strings that share a segment form a block, and
edit distances are only computed within a block.

A skewed block, such as one caused by a common name prefix, is subdivided before pairing. The shared segment is removed
from its strings and the remainder is split again, this time where the strings vary. Removing an unchanged segment
keeps matching strings within the distance threshold, so no match is lost at any depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinsift.functions.names import (
    all_not_null,
    quote_identifiers,
    array_of,
    working_name,
)
from twinsift.functions.pairs import HAS_BOTH_ROWS, left_value, right_value
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.crowding import (
    LEFT_SIZE,
    RIGHT_SIZE,
    split_skewed_keys,
    repartition_for_fanout,
)
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.pairing import pair_with_salting, pair_rows
from twinsift.sources.frames import union_all
from twinsift.sources.scratch import written

# ``_REST`` is ``_TEXT`` without the removed segments; its length is ``_LEFT_LENGTH`` for all left strings in a block.
_BLOCK, _TEXT, _REST, _LEFT_LENGTH = map(
    working_name, ("block", "text", "rest", "left_length")
)
_EDGES, _PIECE, _START, _SIZE = map(working_name, ("edges", "piece", "start", "size"))
_PLACE, _LETTER, _USES, _VARIETY, _SHARE = map(
    working_name, ("place", "letter", "uses", "variety", "share")
)


def edit_distance_join(comparison: Comparison, max_edits: int) -> DataFrame:
    """Join left and right strings that share a key and are at most ``max_edits`` edits apart.

    The strings come from the comparison's single value column. Returns distinct rows with the keys, ``left_text``,
    ``right_text`` and their ``distance``. Nulls never match.
    """
    keys = quote_identifiers(comparison.keys)
    block = (*comparison.keys, _BLOCK, _LEFT_LENGTH)
    rows = _with_equal_segments(comparison, max_edits)
    candidates = []
    while True:
        non_skewed, skewed = split_skewed_keys(
            Comparison(_explode_segments(rows, keys, max_edits), block, (_TEXT,))
        )
        candidates.append(pair_rows(non_skewed).where(HAS_BOTH_ROWS))
        if skewed is None:
            break
        # Fully splitting a string can produce as many rows as its length squared, and prunes nothing once the
        # remainder is no longer than ``max_edits``.
        pairs_per_row = (
            f"double({LEFT_SIZE}) * {RIGHT_SIZE} / ({LEFT_SIZE} + {RIGHT_SIZE})"
        )
        should_split = f"({pairs_per_row} > pow({_LEFT_LENGTH}, 2) AND {_LEFT_LENGTH} > {max_edits})"
        candidates.append(pair_with_salting(skewed.where(f"NOT {should_split}")))
        rows = written(skewed.rows.where(should_split))
        rows = null_safe_lookup(
            rows,
            written(
                _balanced_segment_bounds(rows, quote_identifiers(block), max_edits + 1)
            ),
            block,
        )

    return (
        union_all(candidates)
        .selectExpr(
            *keys,
            f"{left_value(_TEXT)} AS left_text",
            f"{right_value(_TEXT)} AS right_text",
        )
        .withColumn("distance", F.levenshtein("left_text", "right_text", max_edits))
        .where("distance >= 0")
        .distinct()
    )


def _with_equal_segments(comparison: Comparison, max_edits: int) -> DataFrame:
    """Add evenly spaced segment boundaries (``_EDGES``), replicating each right string per candidate left length."""
    [text], num_segments = quote_identifiers(comparison.values), max_edits + 1
    max_length_diff = f"if({IS_LEFT}, 0, {max_edits})"
    bounds = array_of(
        f"int({_LEFT_LENGTH} * {index}L div {num_segments})"
        for index in range(num_segments + 1)
    )
    distinct_rows = comparison.rows.where(all_not_null(comparison.columns)).distinct()
    rows = repartition_for_fanout(distinct_rows, comparison.columns).selectExpr(
        *quote_identifiers(comparison.keys),
        IS_LEFT,
        f"{text} AS {_TEXT}",
        f"{text} AS {_REST}",
        f"0L AS {_BLOCK}",
        f"explode(sequence(greatest(length({text}) - {max_length_diff}, 0), length({text}) + {max_length_diff})) AS {_LEFT_LENGTH}",
    )
    return rows.withColumn(_EDGES, F.expr(bounds))


def _balanced_segment_bounds(
    rows: DataFrame, block: list[str], num_segments: int
) -> DataFrame:
    """Compute per-block boundaries (``_EDGES``) that split the left strings into non-empty segments of similar entropy.

    Uses collision entropy: the negative log probability that two strings have the same character at a position.
    """
    block_window = Window.partitionBy(block)
    entropy_to_midpoint = (
        F.sum(_VARIETY).over(block_window.orderBy(_PLACE)) - F.col(_VARIETY) / 2
    )
    bounds = ["0"]
    for segment in range(1, num_segments):
        balanced_bound = f"int(count_if({_SHARE} < {segment / num_segments}))"
        bounds.append(
            f"least(greatest({balanced_bound}, {bounds[-1]} + 1), {_LEFT_LENGTH} - {num_segments - segment})"
        )
    return (
        rows.where(IS_LEFT)
        .selectExpr(*block, f"posexplode(split({_REST}, '')) AS ({_PLACE}, {_LETTER})")
        .groupBy(*block, _PLACE, _LETTER)
        .agg(F.count("*").alias(_USES))
        .groupBy(*block, _PLACE)
        .agg(F.expr(f"ln(pow(sum({_USES}), 2) / sum(pow({_USES}, 2))) AS {_VARIETY}"))
        .withColumn(
            _SHARE,
            F.try_divide(entropy_to_midpoint, F.sum(_VARIETY).over(block_window)),
        )
        .groupBy(block)
        .agg(F.expr(f"{array_of([*bounds, _LEFT_LENGTH])} AS {_EDGES}"))
    )


def _explode_segments(rows: DataFrame, keys: list[str], max_edits: int) -> DataFrame:
    """Emit one row per left segment and per candidate right substring, removing that substring from ``_REST``."""
    start = f"{_EDGES}[cut.piece]"
    end = f"{_EDGES}[cut.piece + 1]"
    is_valid_shift = f"cut.growth = length({_REST}) - {_LEFT_LENGTH} AND (cut.shift = 0 OR NOT {IS_LEFT})"
    segments_sql = f"""transform(
        filter({_possible_shifts(max_edits)}, cut -> {is_valid_shift}),
        cut -> struct(cut.piece AS {_PIECE}, {start} + cut.shift AS {_START}, {end} - {start} AS {_SIZE}))"""
    return (
        rows.selectExpr("*", f"inline({segments_sql})")
        .where(f"{_START} BETWEEN 0 AND length({_REST}) - {_SIZE}")
        .selectExpr(
            *keys,
            IS_LEFT,
            _TEXT,
            f"overlay({_REST}, '', {_START} + 1, {_SIZE}) AS {_REST}",
            f"xxhash64({_BLOCK}, {_LEFT_LENGTH}, {_PIECE}, substr({_REST}, {_START} + 1, {_SIZE})) AS {_BLOCK}",
            f"{_LEFT_LENGTH} - {_SIZE} AS {_LEFT_LENGTH}",
        )
        .distinct()
    )


def _possible_shifts(max_edits: int) -> str:
    """Build a SQL array of each segment's possible shifts in a right string, for every length difference.

    At least one unchanged segment, with zero-based index i, has at most i edits before it and ``max_edits - i``
    after it, which bounds its shift from either end of the string.
    """
    offsets = range(-max_edits, max_edits + 1)
    return array_of(
        f"struct({length_diff} AS growth, {segment} AS piece, {shift} AS shift)"
        for length_diff in offsets
        for segment in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    )
