"""Data preparation for histograms, box plots, maps and line charts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, isnull, when

from tallyard.functions.numeric import is_finite
from tallyard.operators.columns import union_all
from tallyard.operators.joins import with_group_values
from tallyard.operators.quantiles import QUARTILES, QuantileMethod, exact_quantiles

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def histogram(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    bins: int = 10,
    into: str = "row_count",
    noise: float = 0.0,
) -> DataFrame:
    """Count each group's finite values in equal-width bins numbered from 1, keeping empty bins.

    Bins include their lower edge; only the last includes its upper edge. A constant group's range
    is widened by 0.5 on each side. A group whose range is below `noise` is treated as all zeros.
    """
    values_df = df.select(*keys, col(value_col).cast("double").alias("_value"))
    values_df = values_df.filter(is_finite("_value"))
    min_max_df = values_df.groupBy(*keys).agg(
        expr("min(_value) _min"), expr("max(_value) _max")
    )
    bounds_df = min_max_df.withColumn("_noise", expr("_max - _min") < noise).select(
        *keys,
        "_noise",
        expr(
            "CASE WHEN _noise THEN -0.5 WHEN _min = _max THEN _min - 0.5 ELSE _min END _low"
        ),
        expr(
            "CASE WHEN _noise THEN 0.5 WHEN _min = _max THEN _max + 0.5 ELSE _max END _high"
        ),
    )

    def edge_sql(index: int | str) -> str:
        return f"(_low + {index} * ((_high - _low) / {bins}))"

    # Compare against the exact edges returned, so boundary values are binned consistently.
    cumulative_counts = ", ".join(
        f"count_if(if(_noise, 0, _value) >= {edge_sql(i)})" for i in range(bins)
    )
    return (
        with_group_values(values_df, bounds_df, keys)
        .groupBy(*keys, "_low", "_high")
        .agg(expr(f"array({cumulative_counts}, 0) AS _reaching"))
        .withColumn("bin", expr(f"explode(sequence(1, {bins}))"))
        .select(
            *keys,
            "bin",
            expr(f"{edge_sql('(bin - 1)')} AS lower_edge"),
            expr(f"if(bin = {bins}, _high, {edge_sql('bin')}) AS upper_edge"),
            expr("_reaching[bin - 1] - _reaching[bin]").alias(into),
        )
    )


def with_outlier_side(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Filter to finite values and add each group's quartiles and a `side` outlier label.

    `side` is 'low' or 'high' for values strictly outside the box plot fences, and null otherwise.
    """
    finite_df = df.filter(is_finite(value_col))
    value = col(value_col)
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    side = when(value < q1 - fence_offset, "low").when(
        value > q3 + fence_offset, "high"
    )
    quartiles_df = method(finite_df, value_col, QUARTILES, keys)
    return with_group_values(finite_df, quartiles_df, keys).withColumn("side", side)


def box_stats(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    method: QuantileMethod = exact_quantiles,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute row count, `also` aggregates, quartiles, whiskers and outlier count per group."""
    inlier_value = when(isnull("side"), col(value_col))
    return (
        with_outlier_side(df, value_col, keys, method)
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            *also,
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count("side").alias("outliers"),
        )
    )


def grid_cells(
    df: DataFrame, widths: Mapping[str, float], *aggregates: Column
) -> DataFrame:
    """Aggregate points per non-empty grid cell; `cell_<axis>` is the cell's lower edge."""
    cell_indices = [
        floor(col(axis) / width).alias(f"cell_{axis}") for axis, width in widths.items()
    ]
    edges = {
        f"cell_{axis}": col(f"cell_{axis}") * float(widths[axis]) for axis in widths
    }
    return (
        df.dropna(subset=list(widths))
        .groupBy(*cell_indices)
        .agg(*aggregates)
        .withColumns(edges)
    )


def map_cells(df: DataFrame, degrees: float, *aggregates: Column) -> DataFrame:
    """Apply `grid_cells` to `lat` and `lon`, dropping out-of-range coordinates."""
    valid_df = df.filter("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    return grid_cells(valid_df, {"lat": degrees, "lon": degrees}, *aggregates)


def line_series(
    df: DataFrame, axis_cols: Sequence[str], series_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one `series` and `value` row per axis point and series, preserving nulls."""
    return df.unpivot(list(axis_cols), list(series_cols), "series", "value")


def align_series(dfs: Sequence[DataFrame], axis_cols: Sequence[str]) -> DataFrame:
    """Align DataFrames with one row per axis point on the union of their points, in one shuffle.

    A column may appear in several DataFrames, provided they cover different points.
    """
    combined_df = union_all(dfs)
    series_cols = [name for name in combined_df.columns if name not in axis_cols]
    return combined_df.groupBy(*axis_cols).agg(
        *(F.max(name).alias(name) for name in series_cols)
    )
