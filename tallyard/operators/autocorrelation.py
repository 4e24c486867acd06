"""Autocorrelation and partial autocorrelation of regular series, with 95% confidence bands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    inline_outer,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from tallyard.kernels.lagged import durbin_levinson, lag_moments
from tallyard.operators.blocks import array_udf, pack_series
from tallyard.operators.series import SeriesLayout

Z_95 = 1.96

_MAX_LAG = "least(ceil(10 * log10(length)), (length - 1) div 2)"
# Covers the maximum lag of any series shorter than 10**12 steps.
_LOOKBACK_STEPS = 120


def autocorrelation(
    series_df: DataFrame, layout: SeriesLayout, min_range: float = 1e-9
) -> DataFrame:
    """Compute `acf`, centred on the series mean, and Bartlett's `half_width` per series and lag.

    For n steps, lags run from 0 to ceil(10 log10 n) and stay below n / 2. A series whose value
    range is below `min_range` is treated as constant and produces no rows.
    """
    preceding_lags = Window.partitionBy(*layout.keys).orderBy("lag")
    preceding_lags = preceding_lags.rowsBetween(Window.unboundedPreceding, -1)
    # The sum includes lag 0, whose squared autocorrelation is 1.
    variance = (2 * F.sum(col("acf") ** 2).over(preceding_lags) - 1) / col("length")
    half_width = zeroifnull(Z_95 * sqrt(variance))
    return _compute_correlations(series_df, layout, min_range).select(
        *layout.keys, "lag", "acf", half_width.alias("half_width")
    )


def partial_autocorrelation(
    series_df: DataFrame, layout: SeriesLayout, min_range: float = 1e-9
) -> DataFrame:
    """Compute the Yule-Walker `pacf` and `half_width` per series and lag of `autocorrelation`."""
    pacf_udf = array_udf(durbin_levinson, "array<double>")
    return (
        _compute_correlations(series_df, layout, min_range)
        .groupBy(*layout.keys, "length")
        .agg(sort_array(collect_list(struct("lag", "acf"))).alias("_lags"))
        .select(
            *layout.keys,
            "length",
            posexplode(pacf_udf("_lags.acf")).alias("lag", "pacf"),
        )
        .withColumn("half_width", expr(f"if(lag = 0, 0, {Z_95} / sqrt(length))"))
        .drop("length")
    )


def _compute_correlations(
    series_df: DataFrame, layout: SeriesLayout, min_range: float
) -> DataFrame:
    """Compute the ACF in one pass: centre on block means, then adjust to the series mean."""
    moments_udf = array_udf(
        lag_moments,
        "array<struct<lag int, _pairs bigint, _now double, _then double, _sum double>>",
    )
    block_stats_df = pack_series(series_df, layout, _LOOKBACK_STEPS).frame.select(
        *layout.keys,
        "length",
        array_min(layout.value).alias("_low"),
        array_max(layout.value).alias("_high"),
        moments_udf(layout.value, "_lead", expr(_MAX_LAG)).alias("_moments"),
    )
    series_window = Window.partitionBy(*layout.keys)
    return (
        block_stats_df.select(
            *layout.keys, "length", "_low", "_high", inline_outer("_moments")
        )
        .withColumns(
            {
                "_mean": expr("sum(if(lag = 0, _pairs * _now / length, 0))").over(
                    series_window
                ),
                "_span": F.max("_high").over(series_window)
                - F.min("_low").over(series_window),
            }
        )
        .filter(col("_span") >= min_range)
        .groupBy(*layout.keys, "length", "lag")
        .agg(expr("sum(_sum + _pairs * (_now - _mean) * (_then - _mean)) AS _products"))
        .withColumn(
            "_squares", expr("max(if(lag = 0, _products, NULL))").over(series_window)
        )
        .withColumn("acf", try_divide("_products", "_squares"))
    )
