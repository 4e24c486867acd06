"""Skew-aware joins for attaching per-group results to their source rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyard.limits import BROADCAST_BYTES, GROUP_ROWS
from tallyard.runtime import MaterializedFrame, measure

# Expected number of sampled rows for a key with GROUP_ROWS rows during hot key detection.
_SAMPLE_HITS = 100
# Only the most frequent keys are salted; any other key has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
_MAX_SALTS = 8192


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join; null keys match, as in `groupBy`."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_ids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on `keys`; nulls never match. Downstream steps can reuse the partitioning."""
    return left.join(right, list(keys), how)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
    join: Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame] = join_groups,
) -> DataFrame:
    """Join a lookup table with few rows per key, handling skew in `df`.

    The lookup is materialized once and broadcast if it is small enough. Otherwise a shuffle join
    is used, with any hot keys salted to distribute their rows across tasks.
    """
    materialized = lookup if isinstance(lookup, MaterializedFrame) else measure(lookup)
    if materialized.size <= BROADCAST_BYTES.of(df):
        return join(df, broadcast(materialized.frame), keys, how)
    hot_keys_df = find_hot_keys(df, keys)
    if hot_keys_df is None:
        return join(df, materialized.frame, keys, how)

    cast_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.withColumn("_key_hash", xxhash64(*cast_keys))
        return hashed_df.join(broadcast(hot_keys_df), "_key_hash", "left").drop(
            "_key_hash"
        )

    num_salts = least(coalesce("_salts", lit(1)), lit(_MAX_SALTS))
    # Salt by input partition ID: it separates even duplicate rows and is stable across retries.
    left = with_salt_count(df.withColumn("_salt", spark_partition_id()))
    left = left.withColumn("_salt", pmod("_salt", num_salts)).drop("_salts")
    salt_values = explode(sequence(lit(0), num_salts - 1))
    right = (
        with_salt_count(materialized.frame)
        .withColumn("_salt", salt_values)
        .drop("_salts")
    )
    return join(left, right, [*keys, "_salt"], how).drop("_salt")


def with_group_values(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a table with one row per group; unmatched groups get nulls.

    With no keys, `group_df` has at most one row, and its values are added as literals.
    """
    if keys:
        return join_lookup(df, group_df, keys, "left")
    group_row = group_df.first() or [None] * len(group_df.columns)
    return df.withColumns(
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(group_df.schema, group_row, strict=True)
        }
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of keys with too many rows for one task, or None if none.

    Counts are estimated from a sample, which affects only partitioning, never the join result.
    """
    max_group_rows = GROUP_ROWS.of(df)
    fraction = min(1.0, _SAMPLE_HITS / max_group_rows)
    hot_keys = measure(
        df.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("_key_hash"))
        .agg(ceil(count("*") / (fraction * max_group_rows)).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    return hot_keys.frame if hot_keys.rows else None
