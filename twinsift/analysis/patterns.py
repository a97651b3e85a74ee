"""Analyze which columns change together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.digests import (
    DIGEST_COLUMNS,
    digest_hash_exprs,
    digest_select_exprs,
)
from twinsift.functions.names import (
    quote_identifiers,
    exprs,
    quote_identifier,
    working_name,
)
from twinsift.functions.pairs import HAS_BOTH_ROWS, changed_columns_sql, left_value
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.crowding import (
    LEFT_SIZE,
    RIGHT_SIZE,
    split_skewed_keys,
    repartition_for_fanout,
)
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.pairing import get_unmatched_rows, pair_with_salting, pair_rows
from twinsift.sources.frames import union_all

# Subset counting enumerates every column subset for each row, which is too expensive for wider tables.
_MAX_SUBSET_COLUMNS = 16

_PAIRS, _MOMENT, _SUBSET, _COUNTS = map(
    working_name, ("pairs", "moment", "subset", "counts")
)
_SIGNATURE = (working_name("signature_a"), working_name("signature_b"))


def summarize_change_patterns(comparison: Comparison, time_column: str) -> DataFrame:
    """Return the ``pair_count``, ``key_count`` and time range of each ``changed_columns`` pattern.

    ``earliest`` and ``latest`` are the minimum and maximum of the value column ``time_column`` over the pairs' left
    rows. Keys with far more pairs than rows are counted in linear time, without materializing the pairs.
    """
    non_skewed, skewed = split_skewed_keys(get_unmatched_rows(comparison))
    partial_dfs = [
        _select_pair_patterns(
            pair_rows(non_skewed).where(HAS_BOTH_ROWS), non_skewed, time_column
        )
    ]
    if skewed and len(skewed.values) <= _MAX_SUBSET_COLUMNS:
        num_subsets = 2 ** len(skewed.values)
        is_counting_cheaper = f"double({LEFT_SIZE}) * {RIGHT_SIZE} > {num_subsets}D * ({LEFT_SIZE} + {RIGHT_SIZE})"
        partial_dfs.append(_counted(skewed.where(is_counting_cheaper), time_column))
        skewed = skewed.where(f"NOT ({is_counting_cheaper})")
    if skewed:
        partial_dfs.append(
            _select_pair_patterns(pair_with_salting(skewed), skewed, time_column)
        )
    return (
        union_all(partial_dfs)
        .groupBy(*quote_identifiers(comparison.keys), "changed_columns")
        .agg(
            *exprs(
                f"sum({_PAIRS}) AS {_PAIRS}",
                f"min({_MOMENT}) AS earliest",
                f"max({_MOMENT}) AS latest",
            )
        )
        .groupBy("changed_columns")
        .agg(
            *exprs(
                f"sum({_PAIRS}) AS pair_count",
                "count(*) AS key_count",
                "min(earliest) AS earliest",
                "max(latest) AS latest",
            )
        )
    )


def _select_pair_patterns(
    pairs_df: DataFrame, comparison: Comparison, time_column: str
) -> DataFrame:
    return pairs_df.selectExpr(
        *quote_identifiers(comparison.keys),
        f"{changed_columns_sql(comparison.values)} AS changed_columns",
        f"1L AS {_PAIRS}",
        f"{left_value(time_column)} AS {_MOMENT}",
    )


def _counted(skewed: Comparison, time_column: str) -> DataFrame:
    """Count each left row's pairs per change pattern using inclusion-exclusion.

    An aggregation counts the right rows that match a left row on at least a given subset of columns. Subtracting,
    column by column, those that also match on an additional column leaves the rows that match on exactly that subset.
    """
    keys = quote_identifiers(skewed.keys)
    column_bits = {name: 1 << index for index, name in enumerate(skewed.values)}
    all_subsets = f"sequence(0, {2 ** len(column_bits) - 1})"
    signatures_df = _explode_subset_signatures(
        skewed, time_column, column_bits, all_subsets
    )
    right_counts_df = (
        signatures_df.where(f"NOT {IS_LEFT}")
        .groupBy(*keys, *_SIGNATURE)
        .agg(F.count("*").alias(_PAIRS))
    )
    superset_counts = f"sort_array(collect_list(struct({_SUBSET}, coalesce({_PAIRS}, 0) AS pairs))).pairs"
    exact_counts = f"""aggregate(
        array({", ".join(map(str, column_bits.values()))}),
        {_COUNTS},
        (counts, bit) -> transform(counts, (pairs, subset) -> pairs - if(subset & bit = 0, counts[subset | bit], 0)))"""
    return (
        null_safe_lookup(
            signatures_df.where(IS_LEFT), right_counts_df, [*skewed.keys, *_SIGNATURE]
        )
        .groupBy(*keys, *DIGEST_COLUMNS, _MOMENT)
        .agg(F.expr(f"{superset_counts} AS {_COUNTS}"))
        .selectExpr(
            *keys, _MOMENT, f"posexplode({exact_counts}) AS ({_SUBSET}, {_PAIRS})"
        )
        .where(f"{_PAIRS} > 0")
        .withColumn(
            "changed_columns",
            F.expr(
                changed_columns_sql(
                    column_bits, lambda name: f"{_SUBSET} & {column_bits[name]} = 0"
                )
            ),
        )
        .drop(_SUBSET)
    )


def _explode_subset_signatures(
    skewed: Comparison, time_column: str, column_bits: dict[str, int], all_subsets: str
) -> DataFrame:
    """Explode each row into one row per subset of value columns, with a hash signature of that subset's values."""
    schema = skewed.rows.schema
    hash_exprs = []
    signature_exprs = []
    for hash_index, signature_col in enumerate(_SIGNATURE):
        hash_exprs += [
            f"{digest_hash_exprs(schema, [name], bit)[hash_index]} AS {signature_col}_{bit}"
            for name, bit in column_bits.items()
        ]
        masked_hashes = (
            f"if({_SUBSET} & {bit} = 0, 0L, {signature_col}_{bit})"
            for bit in column_bits.values()
        )
        signature_exprs.append(f"{' ^ '.join(masked_hashes)} AS {signature_col}")
    passthrough_columns = [*quote_identifiers(skewed.keys), IS_LEFT]
    hashed_df = skewed.rows.selectExpr(
        *passthrough_columns,
        *digest_select_exprs(schema, column_bits),
        f"{quote_identifier(time_column)} AS {_MOMENT}",
        *hash_exprs,
    )
    subsets_df = repartition_for_fanout(hashed_df, DIGEST_COLUMNS).withColumn(
        _SUBSET, F.expr(f"explode({all_subsets})")
    )
    return subsets_df.selectExpr(
        *passthrough_columns, *DIGEST_COLUMNS, _MOMENT, _SUBSET, *signature_exprs
    )
