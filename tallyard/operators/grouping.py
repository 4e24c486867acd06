"""Aggregation on high-cardinality keys with bounded partition sizes."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyard.limits import GROUP_ROWS
from tallyard.operators.joins import find_hot_keys
from tallyard.runtime import run_concurrently


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `agg_fn(df)` in bounded partitions. Every grouping in `agg_fn` must include `keys`.

    Spark sizes tasks by compressed bytes, so one task can end up with millions of narrow groups.
    This repartitions by key to about `GROUP_ROWS` rows per partition. Hot keys bypass that
    shuffle and are partially aggregated map-side, so no single task receives all their rows.
    """
    if not keys:
        return agg_fn(df)
    spark = df.sparkSession
    row_count, hot_keys_df = run_concurrently(
        spark, df.count, lambda: find_hot_keys(df, keys)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / GROUP_ROWS.of(df))
    )
    if hot_keys_df is None:
        return agg_fn(df.repartition(num_partitions, *keys))

    is_hot_key = xxhash64(*keys) == col("_key_hash")
    skewed_df, unskewed_df = (
        df.join(broadcast(hot_keys_df), is_hot_key, how) for how in ("semi", "anti")
    )
    return agg_fn(unskewed_df.repartition(num_partitions, *keys)).unionByName(
        agg_fn(skewed_df)
    )
