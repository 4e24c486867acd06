"""Single-pass table profiling: shape, data types, missing values and column cardinalities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    count,
    element_at,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallyard.functions.numeric import rounded_ratio
from tallyard.operators.columns import present_values

# 2**14 sketch registers give a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def count_missing(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the position, row count and null or NaN count of each non-key column per group."""
    columns = [name for name in df.columns if name not in keys]
    present_counts = array(*(count(value) for value in present_values(df, columns)))
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), present_counts.alias("_counts"))
        .select(*keys, "row_count", posexplode("_counts").alias("_index", "_present"))
        .select(
            *keys,
            get(lit(columns), "_index").alias("column_name"),
            expr("_index + 1 AS position"),
            "row_count",
            expr("row_count - _present AS missing_count"),
        )
    )


def with_null_share(counts: DataFrame) -> DataFrame:
    """Add `null_share` to a `count_missing` result, rounded to 4 decimals (null for zero rows)."""
    return counts.withColumn("null_share", rounded_ratio("missing_count", "row_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and completeness, along with the table's shape."""
    data_types = lit([data_type for _, data_type in df.dtypes])
    return with_null_share(count_missing(df)).select(
        "column_name",
        "position",
        element_at(data_types, col("position")).alias("data_type"),
        "row_count",
        lit(len(df.columns)).alias("column_count"),
        expr("row_count - missing_count AS present_count"),
        "null_share",
        expr("missing_count > 0 AS has_nulls"),
    )


def sparse_column_report(
    df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Report null fractions, flagging columns above `threshold` per group and in all groups."""
    null_fraction = col("missing_count") / col("row_count")
    per_group_df = count_missing(df, keys).select(
        *keys,
        "column_name",
        null_fraction.alias("null_share"),
        (null_fraction > threshold).alias("is_sparse"),
    )
    # Safe to broadcast: one row per input column.
    overall_df = per_group_df.groupBy("column_name").agg(
        bool_and("is_sparse").alias("sparse_everywhere")
    )
    return per_group_df.join(broadcast(overall_df), "column_name").select(
        *per_group_df.columns, "sparse_everywhere"
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""
    summaries = []
    for name, value in zip(df.columns, present_values(df, df.columns), strict=True):
        sketch = hll_sketch_agg(
            when(isnotnull(value), xxhash64(value)), _SKETCH_LOG_SIZE
        )
        summaries.append(struct(lit(name), count(value), hll_sketch_estimate(sketch)))
    return (
        df.agg(array(*summaries).alias("_columns"))
        .select(inline("_columns"))
        .toDF("column_name", "present_count", "distinct_estimate")
    )
