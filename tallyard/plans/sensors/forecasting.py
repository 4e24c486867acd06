"""Baselines, AR order selection, residual diagnostics and backtests for per-site hourly series."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from tallyard.functions.numeric import nan_to_null
from tallyard.models.metrics import mean_absolute_error, mean_baseline
from tallyard.operators import autoregression
from tallyard.operators.autocorrelation import autocorrelation
from tallyard.operators.blocks import SeriesBlocks, pack_series
from tallyard.operators.charts import align_series, histogram, line_series
from tallyard.operators.joins import join_lookup, with_group_values
from tallyard.operators.series import (
    SeriesLayout,
    holdout_spans,
    rolling_mean,
    training_part,
    training_steps,
)
from tallyard.plans.sensors.readings import (
    HOURLY_LAYOUT,
    filter_pm25,
    filter_valid_pm25,
    with_local_hour,
)

HOURS_PER_WEEK = 168
TRAIN_FRACTION = 0.9
# Default AR order, maximum order in the sweep, and minimum series length required to fit a model.
FORECAST_ORDER = 26
MAX_ORDER = 30
MIN_HOURS = 100

# A residual range below this threshold is treated as floating-point noise from a perfect fit.
RESIDUAL_TOLERANCE = 1e-6


def with_weekly_rolling_mean(series: DataFrame) -> DataFrame:
    """Add a `rolling_mean` over a trailing seven-day window."""
    return rolling_mean(series, HOURLY_LAYOUT, HOURS_PER_WEEK)


def evaluate_split_baseline(series: DataFrame) -> DataFrame:
    """Compute the train/test split sizes and the mean baseline's training MAE per site."""
    is_train = col("position") < training_steps(TRAIN_FRACTION)
    means = (
        training_part(series, TRAIN_FRACTION)
        .groupBy("site")
        .agg(avg("p2").alias("train_mean"))
    )
    return (
        with_group_values(series, means, ["site"])
        .groupBy("site")
        .agg(
            count_if(is_train).alias("train_hours"),
            count_if(~is_train).alias("test_hours"),
            F.min(when(~is_train, col("local_hour"))).alias("first_test_hour"),
            F.max("train_mean").alias("train_mean"),
            mean_absolute_error(when(is_train, col("p2")), "train_mean").alias(
                "baseline_mae"
            ),
        )
    )


def get_holdout_readings(readings: DataFrame) -> DataFrame:
    """Return the raw PM2.5 readings in each site's test period, including invalid readings."""
    test_ranges = holdout_spans(
        filter_valid_pm25(readings), HOURLY_LAYOUT, TRAIN_FRACTION
    )
    return (
        join_lookup(with_local_hour(filter_pm25(readings)), test_ranges, ["site"])
        .filter("local_hour BETWEEN first_test AND last_test")
        .select("reading_id", "site", "local_hour", nan_to_null("p2").alias("p2"))
    )


def build_model_blocks(
    series: DataFrame,
    order: int = FORECAST_ORDER,
    min_hours: int = MIN_HOURS,
    layout: SeriesLayout = HOURLY_LAYOUT,
) -> SeriesBlocks:
    """Pack series of at least `min_hours` into blocks reusable for both the sweep and `order`."""
    eligible_series = series.filter(col("length") >= min_hours)
    max_lag = max(order, MAX_ORDER)
    return pack_series(
        eligible_series, layout, max_lag, carry=["is_filled"]
    ).materialized()


def fit_training_models(blocks: SeriesBlocks, order: int = FORECAST_ORDER) -> DataFrame:
    """Fit AR models of the given order on the training split and return the model table."""
    return autoregression.fit_autoregression(
        blocks.training_part(TRAIN_FRACTION), order
    )


def order_sweep(blocks: SeriesBlocks) -> DataFrame:
    """Fit and evaluate every order up to `MAX_ORDER` on the training split, flagging the best."""
    return autoregression.sweep_orders(blocks.training_part(TRAIN_FRACTION), MAX_ORDER)


def compute_best_order_residuals(blocks: SeriesBlocks, sweep: DataFrame) -> DataFrame:
    """Return the training residuals of each site's best order as a regular time series."""
    return autoregression.residuals(
        blocks.training_part(TRAIN_FRACTION), sweep.filter("is_best")
    )


def residual_histogram(residuals: DataFrame) -> DataFrame:
    """Count each site's hourly residuals in ten equal-width bins."""
    return histogram(
        residuals, "residual", ["site"], into="hours", noise=RESIDUAL_TOLERANCE
    )


def compute_residual_autocorrelation(residuals: DataFrame) -> DataFrame:
    """Compute the residual autocorrelation of each site's best model."""
    return autocorrelation(
        residuals, replace(HOURLY_LAYOUT, value="residual"), RESIDUAL_TOLERANCE
    )


def backtest(
    blocks: SeriesBlocks, order: int | DataFrame = FORECAST_ORDER
) -> DataFrame:
    """Return each test hour's actual value and its walk-forward forecast from all earlier hours."""
    return autoregression.walk_forward(blocks, order, TRAIN_FRACTION)


def next_hour(blocks: SeriesBlocks, order: int = FORECAST_ORDER) -> DataFrame:
    """Fit on each site's full series and forecast the next hour; `hours` is the series length."""
    models = autoregression.fit_autoregression(blocks, order)
    forecasts = autoregression.forecast_next(blocks, models)
    return forecasts.withColumnsRenamed(
        {"length": "hours", "local_hour": "forecast_hour"}
    )


def evaluate_training_baseline(blocks: SeriesBlocks) -> DataFrame:
    """Compute the training mean and the mean baseline's MAE for each modeled site."""
    return mean_baseline(blocks.training_part(TRAIN_FRACTION).values(), "p2", ["site"])


def scorecard(
    baseline: DataFrame, sweep: DataFrame, backtest_results: DataFrame
) -> DataFrame:
    """Report split sizes, best order, and baseline, training and backtest MAE per modeled site."""
    errors = backtest_results.groupBy("site").agg(
        count("*").alias("test_hours"),
        mean_absolute_error("actual", "predicted").alias("test_mae"),
    )
    scores = sweep.filter("is_best").join(baseline, "site").join(errors, "site")
    return scores.selectExpr(
        "site",
        "fitted_steps + ar_order AS train_hours",
        "test_hours",
        "baseline_mae",
        "ar_order AS best_order",
        "mae AS train_mae",
        "test_mae",
    )


def build_chart_lines(series: DataFrame) -> DataFrame:
    """Align each site's actual and predicted series by hour and return them in long format."""
    blocks = build_model_blocks(series)
    keys = ["site", "local_hour"]
    series_dfs = [
        series.selectExpr(*keys, "p2 AS actual"),
        backtest(blocks).select(*keys, "predicted"),
        next_hour(blocks).drop("hours").toDF(*keys, "predicted"),
    ]
    return line_series(align_series(series_dfs, keys), keys, ["actual", "predicted"])
