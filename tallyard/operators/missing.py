"""Detect, impute and nullify missing values. Imputation never modifies non-null values.

To share one table scan across several imputations, pass the same `value_counts` result as `counts`.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    when,
)

from tallyard.functions.draws import seeded_hash
from tallyard.limits import INLINE_LEVELS
from tallyard.operators.joins import join_lookup
from tallyard.operators.ranking import with_position
from tallyard.operators.statistics import get_column_mode, get_column_value_counts
from tallyard.runtime import collect_if_within_limit, measure


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return reduce(or_, (isnull(name) for name in columns))


def fill_where(
    df: DataFrame, column: str, condition: Column, value: Any, flag_col: str
) -> DataFrame:
    """Fill nulls with `value` where `condition` is true, and flag those rows in `flag_col`."""
    should_fill = isnull(column) & coalesce(condition, lit(False))
    return df.withColumns(
        {column: when(should_fill, value).otherwise(col(column)), flag_col: should_fill}
    )


def fill_mode(df: DataFrame, column: str, counts: DataFrame | None = None) -> DataFrame:
    """Fill nulls with the column's mode, if it has one."""
    return df.withColumn(
        column, coalesce(column, lit(get_column_mode(df, column, counts)))
    )


def fill_proportional(
    df: DataFrame,
    column: str,
    id_cols: Sequence[str],
    seed: int,
    flag_col: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls by sampling from the non-missing values, and flag those rows in `flag_col`.

    Each row hashes its `id_cols` and the seed to a rank, and takes the value at that rank in
    the sorted column. The result therefore does not depend on partitioning.
    """
    level_counts = collect_if_within_limit(
        get_column_value_counts(df, column, counts), INLINE_LEVELS.of(df)
    )
    if level_counts is None:
        return _fill_from_donors(df, column, id_cols, seed, flag_col)
    if not level_counts:
        return df.withColumn(flag_col, lit(False))
    values, frequencies = zip(*sorted(level_counts), strict=True)
    sampled_rank = _ticket(id_cols, seed, sum(frequencies))
    # The rank's insertion point in the cumulative counts is the index of the sampled value.
    cumulative_counts = lit(list(accumulate(frequencies))).cast("array<bigint>")
    value_index = array_position(
        sort_array(array_append(cumulative_counts, sampled_rank)), sampled_rank
    )
    sampled_value = element_at(lit(list(values)), value_index.cast("int"))
    return df.withColumns(
        {column: coalesce(column, sampled_value), flag_col: isnull(column)}
    )


def _ticket(id_cols: Sequence[str], seed: int, donor_count: int) -> Column:
    return pmod(seeded_hash(id_cols, seed), lit(donor_count)) + 1


def _fill_from_donors(
    df: DataFrame, column: str, id_cols: Sequence[str], seed: int, flag_col: str
) -> DataFrame:
    """Apply the same sampling at any cardinality, using a skew-free join to ranked donor rows."""
    non_null_df = df.filter(isnotnull(column))
    donors_df = with_position(
        non_null_df.select(column, *id_cols), [column, *id_cols], into="_ticket"
    )
    sampled_rank = _ticket(id_cols, seed, non_null_df.count())
    null_df = df.filter(isnull(column)).drop(column).withColumn("_ticket", sampled_rank)
    filled_df = null_df.join(donors_df.select("_ticket", column), "_ticket").drop(
        "_ticket"
    )
    return non_null_df.withColumn(flag_col, lit(False)).unionByName(
        filled_df.withColumn(flag_col, lit(True))
    )


class NullifiedResult(NamedTuple):
    """Rows with sparse columns set to null, and the columns that are sparse in every group."""

    rows: DataFrame
    sparse_everywhere: list[str]

    def without_sparse(self) -> DataFrame:
        """Drop the columns that are sparse in every group."""
        return self.rows.drop(*self.sparse_everywhere)


def nullify_sparse_columns(
    df: DataFrame,
    columns: Sequence[str],
    group_by: str | Sequence[str],
    threshold: float,
) -> NullifiedResult:
    """Set a column to null in each group where its null fraction exceeds `threshold`."""
    keys = [group_by] if isinstance(group_by, str) else group_by
    flag_cols = {name: f"_dense_{name}" for name in columns}
    max_nulls = count("*") * threshold
    dense_flags = measure(
        df.groupBy(*keys).agg(
            *(
                (count_if(isnull(name)) <= max_nulls).alias(flag)
                for name, flag in flag_cols.items()
            )
        ),
        **{flag: bool_or(flag) for flag in flag_cols.values()},
    )
    nullified_df = join_lookup(df, dense_flags, keys).withColumns(
        {name: when(col(flag), col(name)) for name, flag in flag_cols.items()}
    )
    sparse_cols = [
        name for name, flag in flag_cols.items() if dense_flags.metrics[flag] is False
    ]
    return NullifiedResult(nullified_df.drop(*flag_cols.values()), sparse_cols)
