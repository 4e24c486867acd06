"""Hourly means, weekly averages and forecasts from a stream of sensor readings.

Late data is always accepted, so no watermark can finalise an hourly window. Open windows are
therefore persisted in tables to avoid unbounded state store growth. A stream must be restarted
with its original `network` and `order`.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyard.plans.sensors.forecasting import FORECAST_ORDER
from tallyard.plans.sensors.incremental import (
    HourlyMeans,
    LiveForecasts,
    WeeklyAverages,
)
from tallyard.plans.sensors.readings import DEFAULT_NETWORK, Network, flatten
from tallyard.sources.schemas import SENSOR_READINGS
from tallyard.streaming.inbox import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    stream_table,
)


def start_hourly_means(
    spark: SparkSession,
    inbox: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    network: Network = DEFAULT_NETWORK,
) -> StreamingQuery:
    """Start a query that updates PM2.5 `hourly_means` per site, including late readings."""
    return _start_readings_stream(
        spark, inbox, HourlyMeans(spark, output, network), pace
    )


def start_weekly_averages(
    spark: SparkSession,
    inbox: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    network: Network = DEFAULT_NETWORK,
) -> StreamingQuery:
    """Start a query that updates each site's latest seven-day PM2.5 mean in `weekly_averages`."""
    return _start_readings_stream(
        spark, inbox, WeeklyAverages(spark, output, network), pace
    )


def start_forecasts(
    spark: SparkSession,
    inbox: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    network: Network = DEFAULT_NETWORK,
    order: int = FORECAST_ORDER,
) -> StreamingQuery:
    """Start a query that refits sites with new readings and updates their next-hour `forecasts`."""
    return _start_readings_stream(
        spark, inbox, LiveForecasts(spark, output, network, order), pace
    )


def _start_readings_stream(
    spark: SparkSession,
    inbox: str,
    sink: HourlyMeans | WeeklyAverages | LiveForecasts,
    pace: TriggerConfig,
) -> StreamingQuery:
    readings_df = flatten(stream_table(spark, inbox, SENSOR_READINGS, pace))
    projected_df = readings_df.select("site", "measurement", "ts", "p2")
    return for_each_batch(projected_df, sink.tables, pace, sink.add, [SENSOR_READINGS])
