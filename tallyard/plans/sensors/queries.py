"""Report queries over the `sensor_readings` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tallyard.operators.autocorrelation import autocorrelation, partial_autocorrelation
from tallyard.operators.blocks import SeriesBlocks
from tallyard.operators.series import build_lag_matrix
from tallyard.plans.sensors import forecasting, jobs, readings
from tallyard.plans.sensors.readings import HOURLY_LAYOUT, Network
from tallyard.runtime import materialize, make_scratch_path
from tallyard.sources.tables import input_path

# Network and model settings for a time zone with a half-hour UTC offset and daylight saving time.
COASTAL_NETWORK = Network(zone="America/St_Johns", fault_limit=500)
COASTAL_ORDER, COASTAL_MIN_HOURS = 48, 200


def readings_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and measurement names for each site."""
    return readings.summarize_sites(_load_readings(spark, data_dir))


def readings_per_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and sites per measurement name, including misspelt names."""
    return readings.summarize_measurements(_load_readings(spark, data_dir))


def site_readings_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus site's raw PM2.5 readings in local time."""
    return readings.extract_site_readings(_load_readings(spark, data_dir))


def approx_site_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box plot statistics of raw PM2.5 per site to check the fault threshold."""
    return readings.compute_site_box_stats(_load_readings(spark, data_dir))


def resample_all_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's four measurements to hourly means, with null means during outages."""
    return readings.aggregate_hourly_measurements(_load_readings(spark, data_dir))


def prepare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each site's gap-filled hourly PM2.5 series."""
    return jobs.run_series(
        spark, _get_source_path(data_dir), make_scratch_path(spark, "series")
    )


def series_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's hourly PM2.5 with its seven-day rolling mean."""
    rolling_means = forecasting.with_weekly_rolling_mean(_series(spark, data_dir))
    return rolling_means.select("site", "local_hour", "p2", "rolling_mean")


def series_lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly value with the lag features used to fit an autoregressive (AR) model."""
    lagged = build_lag_matrix(
        _series(spark, data_dir), HOURLY_LAYOUT, forecasting.FORECAST_ORDER
    )
    return lagged.select("site", "local_hour", "p2", "lags")


def series_split_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's train/test split sizes and the MAE of predicting its training mean."""
    return forecasting.evaluate_split_baseline(_series(spark, data_dir))


def series_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's autocorrelation by lag, with a 95% confidence band."""
    return autocorrelation(_series(spark, data_dir), HOURLY_LAYOUT)


def series_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's partial autocorrelation by lag, with a 95% confidence band."""
    return partial_autocorrelation(_series(spark, data_dir), HOURLY_LAYOUT)


def holdout_hour_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings in each site's test period, for investigating forecast errors."""
    return forecasting.get_holdout_readings(_load_readings(spark, data_dir))


def sensor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run diagnostics, order selection and a backtest for the focus site, and write the results."""
    return jobs.run_site_forecast(
        spark, _get_source_path(data_dir), make_scratch_path(spark, "forecast")
    )


def site_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scorecard of baseline MAE, best AR order and backtest MAE per site."""
    return jobs.run_scorecard(
        spark, _get_source_path(data_dir), make_scratch_path(spark, "scorecard")
    )


def ar_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save AR models, returning one coefficient per site and lag; lag 0 is the intercept."""
    models = jobs.run_model_fit(
        spark, _get_source_path(data_dir), make_scratch_path(spark, "models")
    )
    return models.select("site", posexplode("coefficients").alias("lag", "coefficient"))


def ar_order_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's training error for every AR order and flag the best order."""
    sweep = forecasting.order_sweep(_load_model_blocks(spark, data_dir))
    return sweep.drop("coefficients").withColumnRenamed("fitted_steps", "fitted_hours")


def ar_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted values and residuals on the training set for each site's best AR order."""
    return _compute_residuals(spark, data_dir).drop("position", "length")


def ar_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each site's training residuals."""
    residuals = materialize(
        _compute_residuals(spark, data_dir).select("site", "residual")
    )
    return forecasting.residual_histogram(residuals)


def ar_residual_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual autocorrelation of each site's best model."""
    return forecasting.compute_residual_autocorrelation(
        _compute_residuals(spark, data_dir)
    )


def ar_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the hour after each site's latest observation."""
    return forecasting.next_hour(_load_model_blocks(spark, data_dir)).drop("hours")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each test hour per site, refitting the model on all preceding hours."""
    return forecasting.backtest(_load_model_blocks(spark, data_dir))


def ar_stored_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on each site's training set, then load it to forecast the next hour."""
    output = make_scratch_path(spark, "models")
    jobs.run_model_fit(spark, _get_source_path(data_dir), output)
    return jobs.run_stored_forecast(
        spark, _get_source_path(data_dir), f"{output}/models", output
    )


def best_order_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each site using the AR order with the lowest training error."""
    return jobs.run_tuning(
        spark, _get_source_path(data_dir), make_scratch_path(spark, "tuned")
    )


def network_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly series and next-hour forecasts using the `COASTAL_NETWORK` settings."""
    output = make_scratch_path(spark, "network")
    model_params = (COASTAL_ORDER, COASTAL_MIN_HOURS)
    return jobs.run_network_forecast(
        spark, _get_source_path(data_dir), output, *model_params, COASTAL_NETWORK
    )


def forecast_chart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast PM2.5 on a shared time axis, in long format for line charts."""
    return forecasting.build_chart_lines(_series(spark, data_dir))


def _get_source_path(data_dir: str) -> str:
    return input_path(data_dir, "sensor_readings")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_readings(spark, _get_source_path(data_dir))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.build_hourly_series(_load_readings(spark, data_dir))


def _load_model_blocks(spark: SparkSession, data_dir: str) -> SeriesBlocks:
    return forecasting.build_model_blocks(_series(spark, data_dir))


def _compute_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks = _load_model_blocks(spark, data_dir)
    return forecasting.compute_best_order_residuals(
        blocks, forecasting.order_sweep(blocks)
    )
