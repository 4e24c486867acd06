"""Job entry points for the air sensor workflow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyard.functions.numeric import round_half_even
from tallyard.models.metrics import mean_absolute_error
from tallyard.operators.autocorrelation import autocorrelation, partial_autocorrelation
from tallyard.operators.autoregression import forecast_next
from tallyard.operators.blocks import SeriesBlocks, pack_series
from tallyard.operators.joins import with_group_values
from tallyard.plans.sensors import exports, forecasting
from tallyard.plans.sensors.forecasting import FORECAST_ORDER
from tallyard.plans.sensors.incremental import DocumentMirror, SeriesStore
from tallyard.plans.sensors.readings import (
    UTC_HOURLY_LAYOUT,
    FOCUS_SITE,
    DEFAULT_NETWORK,
    HOURLY_LAYOUT,
    SERIES_COLUMNS,
    Network,
    build_utc_hourly_series,
    flatten,
    build_hourly_series,
    summarize_sites,
    with_utc_and_local_times,
)
from tallyard.runtime import run_concurrently
from tallyard.sources.lines import read_lines, store_parsed
from tallyard.sources.schemas import SENSOR_READINGS
from tallyard.sources.store import write_table, write_tables
from tallyard.sources.tables import read_table


def read_readings(spark: SparkSession, source: str) -> DataFrame:
    """Read, validate and flatten the nested sensor documents at `source`."""
    return flatten(read_table(spark, source, SENSOR_READINGS))


def run_ingest(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest a folder of JSON exports into `documents`, writing rejected lines to `quarantine`."""
    parsed = exports.parse_exports(read_lines(spark, folder).drop("line_no"))
    return store_parsed(parsed, output, "documents", exports.DOCUMENTS_SCHEMA.names)


def run_mirror(
    spark: SparkSession, folder: str, output: str, delivery: str
) -> DataFrame:
    """Upsert a named batch of JSON exports into `latest_documents`, keyed by document id."""
    mirror = DocumentMirror(spark, output)
    mirror.add(read_lines(spark, folder), delivery)
    return mirror.documents.read()


def run_series(
    spark: SparkSession, readings: str, output: str, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Write each site's gap-filled hourly PM2.5 to `series`, overwriting any previous output."""
    series = build_hourly_series(read_readings(spark, readings), network)
    return write_table(series.select(*SERIES_COLUMNS), f"{output}/series")


def run_series_from_exports(
    spark: SparkSession, folder: str, output: str, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Ingest JSON exports into `versions` and write `series` from each document's latest version."""
    parsed = exports.parse_exports(read_lines(spark, folder))
    versions = store_parsed(
        parsed, output, "versions", [*exports.DOCUMENTS_SCHEMA.names, "line_no"]
    )
    series = build_hourly_series(exports.get_latest_versions(versions), network)
    return write_table(series.select(*SERIES_COLUMNS), f"{output}/series")


def run_series_update(
    spark: SparkSession,
    readings: str,
    output: str,
    delivery: str,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Merge a named batch of new and late-arriving readings into `running_series`."""
    store = SeriesStore(spark, output, network)
    store.add(read_readings(spark, readings), delivery)
    return store.read()


def run_model_fit(
    spark: SparkSession,
    readings: str,
    output: str,
    order: int = FORECAST_ORDER,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Fit an autoregressive (AR) model on each site's training set and write it to `models`."""
    blocks = _load_model_blocks(spark, readings, order, network)
    return write_table(
        forecasting.fit_training_models(blocks, order), f"{output}/models"
    )


def run_stored_forecast(
    spark: SparkSession,
    readings: str,
    models: str,
    output: str,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Write each site's next-hour forecast to `forecasts` using saved models, without refitting."""
    models_df = read_table(spark, models)
    order = models_df.agg(F.max("ar_order")).first()[0] or FORECAST_ORDER
    series = build_hourly_series(read_readings(spark, readings), network)
    forecasts = forecast_next(
        pack_series(series, HOURLY_LAYOUT, order), models_df
    ).drop("length")
    output_df = forecasts.withColumnRenamed("local_hour", "forecast_hour")
    return write_table(output_df, f"{output}/forecasts")


def run_network_forecast(
    spark: SparkSession,
    readings: str,
    output: str,
    order: int = FORECAST_ORDER,
    min_hours: int = forecasting.MIN_HOURS,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Write each site's `series` and next-hour `forecasts`, indexed in UTC to avoid DST shifts.

    Returns the union of both tables, with `kind` set to observed, filled or forecast.
    """
    series = build_utc_hourly_series(read_readings(spark, readings), network)
    kind_expr = "if(is_filled, 'filled', 'observed') AS kind"

    def build_forecasts() -> DataFrame:
        blocks = forecasting.build_model_blocks(
            series, order, min_hours, UTC_HOURLY_LAYOUT
        )
        forecasts = forecasting.next_hour(blocks, order)
        output_df = forecasts.selectExpr(
            "site", UTC_HOURLY_LAYOUT.time, "'forecast' AS kind", "forecast AS p2"
        )
        return with_utc_and_local_times(output_df, network.zone)

    hourly_df = with_utc_and_local_times(
        series.selectExpr("site", UTC_HOURLY_LAYOUT.time, kind_expr, "p2"), network.zone
    )
    tables = write_tables(
        spark, output, series=lambda: hourly_df, forecasts=build_forecasts
    )
    return tables["series"].unionByName(tables["forecasts"])


def run_scorecard(
    spark: SparkSession,
    readings: str,
    output: str,
    order: int = FORECAST_ORDER,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Write each site's baseline MAE, best AR order and backtest MAE to `scorecard`."""
    blocks = _load_model_blocks(spark, readings, order, network)
    baseline = forecasting.evaluate_training_baseline(blocks)
    sweep = forecasting.order_sweep(blocks)
    backtest = forecasting.backtest(blocks, order)
    return write_table(
        forecasting.scorecard(baseline, sweep, backtest), f"{output}/scorecard"
    )


def run_tuning(
    spark: SparkSession,
    readings: str,
    output: str,
    order: int | None = None,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Write each site's `order_sweep` and a `backtest` using `order`, or its best order if None.

    Returns the backtest with the site's AR order and test MAE on every row.
    """
    blocks = _load_model_blocks(spark, readings, order or FORECAST_ORDER, network)
    is_chosen = col("is_best") if order is None else col("ar_order") == order
    order_scores = forecasting.order_sweep(blocks).withColumn("is_chosen", is_chosen)
    sweep = write_table(order_scores.drop("coefficients"), f"{output}/order_sweep")
    selected_orders = sweep.filter("is_best").select("site", "ar_order")
    if order is not None:
        selected_orders = selected_orders.withColumn("ar_order", lit(order))
    backtest = write_table(
        forecasting.backtest(blocks, selected_orders), f"{output}/backtest"
    )
    test_mae = mean_absolute_error("actual", "predicted").alias("test_mae")
    scores = backtest.groupBy("site").agg(test_mae).join(selected_orders, "site")
    return with_group_values(backtest, scores, ["site"]).select(
        "site", "local_hour", "ar_order", "actual", "predicted", "test_mae"
    )


def run_site_forecast(
    spark: SparkSession,
    readings: str,
    output: str,
    site: int = FOCUS_SITE,
    order: int = FORECAST_ORDER,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Write one site's series, diagnostics, order selection results and walk-forward `backtest`.

    Returns the backtest with the site's scores on every row.
    """
    readings_df = read_readings(spark, readings)
    series = build_hourly_series(readings_df.filter(col("site") == site), network)
    blocks = forecasting.build_model_blocks(series, order)
    sweep, tables = run_concurrently(
        spark,
        lambda: _select_order(blocks, output),
        lambda: write_tables(
            spark,
            output,
            backtest=lambda: forecasting.backtest(blocks, order),
            baseline=lambda: forecasting.evaluate_training_baseline(blocks),
            sites=lambda: summarize_sites(readings_df),
            series=lambda: forecasting.with_weekly_rolling_mean(series).drop(
                "position", "length"
            ),
            acf=lambda: autocorrelation(series, HOURLY_LAYOUT),
            pacf=lambda: partial_autocorrelation(series, HOURLY_LAYOUT),
        ),
    )
    scores = forecasting.scorecard(
        tables["baseline"], sweep, tables["backtest"]
    ).select(
        "best_order", "baseline_mae", round_half_even("test_mae", 2).alias("test_mae")
    )
    predictions = tables["backtest"].select("local_hour", "actual", "predicted")
    return with_group_values(predictions, scores, keys=())


def _load_model_blocks(
    spark: SparkSession, readings: str, order: int, network: Network
) -> SeriesBlocks:
    return forecasting.build_model_blocks(
        build_hourly_series(read_readings(spark, readings), network), order
    )


def _select_order(blocks: SeriesBlocks, output: str) -> DataFrame:
    """Write the order sweep and the best order's residual diagnostics, and return the sweep."""
    sweep = write_table(forecasting.order_sweep(blocks), f"{output}/order_sweep")
    residuals = write_table(
        forecasting.compute_best_order_residuals(blocks, sweep), f"{output}/residuals"
    )
    write_tables(
        sweep.sparkSession,
        output,
        residual_histogram=lambda: forecasting.residual_histogram(residuals),
        residual_acf=lambda: forecasting.compute_residual_autocorrelation(residuals),
    )
    return sweep
