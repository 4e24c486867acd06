"""Profile nested sensor readings and resample them into hourly series per site."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    sort_array,
    when,
)

from tallyard.functions.clock import local_step_start, to_local_time, utc_step_start
from tallyard.functions.numeric import is_finite, nan_to_null
from tallyard.operators.charts import box_stats
from tallyard.operators.quantiles import approx_quantiles
from tallyard.operators.series import SeriesLayout, fill_gaps, resample

TIME_ZONE = "Africa/Dar_es_Salaam"
FOCUS_SITE = 11

PM25 = "P2"
# PM2.5 readings at or above this threshold are treated as sensor faults.
PM25_LIMIT = 100

# Each measurement is stored in the column matching its lowercased name.
MEASUREMENTS = ("P2", "P1", "temperature", "humidity")

HOURLY_LAYOUT = SeriesLayout(keys=("site",), time="local_hour", value="p2")
SERIES_COLUMNS = ("site", "local_hour", "p2", "is_filled")

# Hourly intervals of elapsed time, each keyed by the UTC hour that contains its start.
UTC_HOURLY_LAYOUT = replace(HOURLY_LAYOUT, time="utc_hour")


@dataclass(frozen=True)
class Network:
    """Sensor network settings: the time zone and the inclusive PM2.5 fault threshold."""

    zone: str = TIME_ZONE
    fault_limit: float = PM25_LIMIT


DEFAULT_NETWORK = Network()


def flatten(documents: DataFrame) -> DataFrame:
    """Replace the `metadata` struct with top-level `site` and `measurement` columns."""
    return documents.select("*", "metadata.site", "metadata.measurement").drop(
        "metadata"
    )


def with_local_hour(readings: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Drop readings with a null site or timestamp and add the start of the hour as `local_hour`."""
    valid_readings = readings.filter("site IS NOT NULL AND ts IS NOT NULL")
    return valid_readings.withColumn(
        HOURLY_LAYOUT.time, local_step_start("ts", zone, HOURLY_LAYOUT.step_seconds)
    )


def filter_pm25(readings: DataFrame) -> DataFrame:
    """Filter to PM2.5 readings without validating their values."""
    return readings.filter(col("measurement") == PM25)


def filter_valid_pm25(
    readings: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Filter to finite PM2.5 readings below the fault threshold and add `local_hour`."""
    is_valid = (col("p2") < network.fault_limit) & is_finite("p2")
    return with_local_hour(filter_pm25(readings).filter(is_valid), network.zone)


def hourly_means(readings: DataFrame, network: Network = DEFAULT_NETWORK) -> DataFrame:
    """Compute the count, sum and mean of valid PM2.5 readings per site and observed hour."""
    return resample(filter_valid_pm25(readings, network), HOURLY_LAYOUT)


def build_hourly_series(
    readings: DataFrame, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Build each site's hourly PM2.5 series in local time, forward-filling gaps."""
    return fill_gaps(
        hourly_means(readings, network).drop("readings", "total"), HOURLY_LAYOUT
    )


def build_utc_hourly_series(readings: DataFrame, network: Network) -> DataFrame:
    """Build the forward-filled hourly series in UTC, so DST transitions never add or merge hours."""
    hour_start = utc_step_start("ts", network.zone, UTC_HOURLY_LAYOUT.step_seconds)
    means = resample(
        filter_valid_pm25(readings, network).withColumn(
            UTC_HOURLY_LAYOUT.time, hour_start
        ),
        UTC_HOURLY_LAYOUT,
    )
    return fill_gaps(means.drop("readings", "total"), UTC_HOURLY_LAYOUT)


def with_utc_and_local_times(hourly_df: DataFrame, zone: str) -> DataFrame:
    """Replace `utc_hour` with each interval's start time, as `utc_start` and `local_hour`."""
    last_second = col(UTC_HOURLY_LAYOUT.time) + expr(
        f"INTERVAL {UTC_HOURLY_LAYOUT.step_seconds - 1} SECONDS"
    )
    hour_start = utc_step_start(last_second, zone, UTC_HOURLY_LAYOUT.step_seconds)
    time_cols = hour_start.alias("utc_start"), to_local_time(hour_start, zone).alias(
        "local_hour"
    )
    return hourly_df.select(
        "site", *time_cols, *hourly_df.drop("site", UTC_HOURLY_LAYOUT.time).columns
    )


def aggregate_hourly_measurements(readings: DataFrame) -> DataFrame:
    """Compute hourly counts and means of all `MEASUREMENTS`; gaps get a zero count and null mean."""
    layout = SeriesLayout(
        keys=("site", "measurement"), time="local_hour", value="mean_value"
    )
    value = coalesce(
        *(when(col("measurement") == name, col(name.lower())) for name in MEASUREMENTS)
    )
    valid_readings = with_local_hour(readings.filter(is_finite(value))).withColumn(
        layout.value, value
    )
    return fill_gaps(resample(valid_readings, layout).drop("total"), layout).selectExpr(
        *layout.keys,
        "local_hour",
        "zeroifnull(readings) AS readings",
        "if(is_filled, NULL, mean_value) AS mean_value",
    )


def summarize_sites(readings: DataFrame) -> DataFrame:
    """Return the reading count and measurement names per site, including the null site."""
    return (
        readings.groupBy("site", "measurement")
        .count()
        .groupBy("site")
        .agg(
            F.sum("count").alias("readings"),
            sort_array(collect_list("measurement")).alias("measurements"),
        )
    )


def summarize_measurements(readings: DataFrame) -> DataFrame:
    """Count readings and distinct sites for each non-null measurement name."""
    return (
        readings.filter(isnotnull("measurement"))
        .groupBy("measurement")
        .agg(count("*").alias("readings"), count_distinct("site").alias("sites"))
    )


def extract_site_readings(readings: DataFrame, site: int = FOCUS_SITE) -> DataFrame:
    """Return one site's raw PM2.5 readings in local time."""
    return filter_pm25(readings.filter(col("site") == site)).select(
        "reading_id",
        to_local_time("ts", TIME_ZONE).alias("local_ts"),
        nan_to_null("p2").alias("p2"),
    )


def compute_site_box_stats(readings: DataFrame) -> DataFrame:
    """Compute raw PM2.5 box plot statistics per site and count readings at or above `PM25_LIMIT`."""
    raw_readings = filter_pm25(readings).filter(isnotnull("site"))
    over_limit = count_if(col("p2") >= PM25_LIMIT).alias("over_limit")
    stats = box_stats(raw_readings, "p2", ["site"], approx_quantiles, also=[over_limit])
    return stats.withColumnRenamed("row_count", "readings")
