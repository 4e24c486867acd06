"""Value counts, category indexes, group means and summary statistics."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
)

from tallyard.functions.categories import get_ordinal_levels
from tallyard.functions.numeric import finite_or_null
from tallyard.operators.columns import present_values
from tallyard.operators.quantiles import QUARTILES, exact_quantiles, sketched_quantiles
from tallyard.operators.ranking import with_position
from tallyard.runtime import create_local_dataframe

SUMMARY_MEASURES = ("count", "mean", "std", "min", "q1", "median", "q3", "max")

_SUMMARY_AGGREGATES = {
    "count": count,
    "mean": avg,
    "std": stddev_samp,
    "min": F.min,
    "max": F.max,
}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and non-missing value in one pass. Columns must share a data type."""
    values_df = df.select(*present_values(df, columns)).toDF(*columns)
    return (
        values_df.unpivot([], list(columns), "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def value_proportions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `value_counts` with each value's share and rank in its column, most frequent first."""
    order_by = [desc("row_count"), "value"]
    ranked_df = with_position(value_counts(df, columns), order_by, ["column_name"])
    # Safe to broadcast: one row per input column.
    totals_df = ranked_df.groupBy("column_name").agg(F.sum("row_count").alias("_total"))
    return ranked_df.join(broadcast(totals_df), "column_name").selectExpr(
        "column_name", "value", "row_count", "row_count / _total AS share", "position"
    )


def get_column_value_counts(
    df: DataFrame, column: str, counts: DataFrame | None = None
) -> DataFrame:
    """Return one column's `value` and `row_count`, reusing a `value_counts` result if given."""
    counts = value_counts(df, [column]) if counts is None else counts
    return counts.filter(col("column_name") == column).select("value", "row_count")


def get_column_mode(df: DataFrame, column: str, counts: DataFrame | None = None) -> Any:
    """Return the most frequent non-missing value (smallest on ties), or None if there is none."""
    mode_row = (
        get_column_value_counts(df, column, counts)
        .orderBy(desc("row_count"), "value")
        .first()
    )
    return mode_row["value"] if mode_row else None


def index_nominal_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of string columns with counts and 0-based codes in sort order."""
    ranked_df = with_position(
        value_counts(df, columns), ["value"], ["column_name"], data_type="int"
    )
    return ranked_df.selectExpr(
        "column_name", "value AS level", "position - 1 AS code", "row_count"
    )


def ordered_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the declared levels of ordinal columns with row counts and 0-based codes."""
    levels_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, level, code)
            for name in columns
            for code, level in enumerate(get_ordinal_levels(df, name))
        ],
        "column_name string, level string, code int",
    )
    counts = value_counts(df, columns).withColumnRenamed("value", "level")
    return levels_df.join(counts, ["column_name", "level"], "left").fillna(
        {"row_count": 0}
    )


def rank_group_means(
    df: DataFrame, category_col: str, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null category's row count and mean, ranked by ascending mean per group."""
    means_df = (
        df.filter(isnotnull(category_col))
        .groupBy(*keys, category_col)
        .agg(count("*").alias("row_count"), avg(value_col).alias("mean"))
    )
    return with_position(means_df, ["mean", category_col], keys, data_type="int")


def class_balance(df: DataFrame, label_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return class counts, class proportions and majority-class baseline accuracy per group."""
    group_window = Window.partitionBy(*keys)
    total = F.sum("row_count").over(group_window)
    counts = df.groupBy(*keys, label_col).agg(count("*").alias("row_count"))
    return counts.withColumns(
        {
            "share": col("row_count") / total,
            "baseline_accuracy": F.max("row_count").over(group_window) / total,
        }
    )


def describe(
    df: DataFrame, columns: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Return one row per numeric column with the `SUMMARY_MEASURES` of its finite values.

    With `approximate`, quartiles are estimated from a sketch, so the table is scanned only once.
    """
    numeric_df = df.select(
        *(finite_or_null(name).cast("double").alias(name) for name in columns)
    )

    def build_summary(name: str) -> Column:
        stats = [
            aggregate(name).alias(stat_name)
            for stat_name, aggregate in _SUMMARY_AGGREGATES.items()
        ]
        quartiles = sketched_quantiles(name, QUARTILES) if approximate else []
        return struct(lit(name).alias("column_name"), *stats, *quartiles)

    summary_df = numeric_df.agg(
        array(*map(build_summary, columns)).alias("_all")
    ).select(inline("_all"))
    if not approximate:
        unpivoted_df = numeric_df.unpivot([], list(columns), "column_name", "value")
        # Safe to broadcast: one row per input column.
        quartiles_df = broadcast(
            exact_quantiles(unpivoted_df, "value", QUARTILES, ["column_name"])
        )
        summary_df = summary_df.join(quartiles_df, "column_name", "left")
    return summary_df.select("column_name", *SUMMARY_MEASURES)
