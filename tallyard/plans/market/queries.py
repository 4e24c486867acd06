"""Report queries over the `home_feed_usd` and `home_feed_brl` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.ranking import slice_rows
from tallyard.operators.statistics import describe
from tallyard.plans.market import feeds, jobs, reports
from tallyard.runtime import materialize, make_scratch_path
from tallyard.sources.tables import input_path, read_inputs

FEEDS = ("home_feed_usd", "home_feed_brl")

PREVIEW_HOMES = 20_000


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full market report: summary statistics, regional prices and southern states."""
    usd_path, brl_path = (input_path(data_dir, name) for name in FEEDS)
    return jobs.run_market_report(
        spark, usd_path, brl_path, make_scratch_path(spark, "market")
    )


def merge_home_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds and write a single table of homes priced in USD."""
    usd_path, brl_path = (input_path(data_dir, name) for name in FEEDS)
    return jobs.run_merge(spark, usd_path, brl_path, make_scratch_path(spark, "homes"))


def home_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's coefficients for area, location, property type, region and state."""
    usd_path, brl_path = (input_path(data_dir, name) for name in FEEDS)
    return jobs.run_price_model(
        spark, usd_path, brl_path, make_scratch_path(spark, "home-prices")
    )


def home_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rows by validation outcome: kept, incomplete or unparsable."""
    return feeds.count_feed_outcomes(*read_inputs(spark, data_dir, *FEEDS))


def mean_price_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by mean home price in ascending order."""
    return reports.rank_regions(_load_homes(spark, data_dir))


def home_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of all home prices."""
    return reports.price_histogram(_materialize_homes(spark, data_dir, "price_usd"))


def home_area_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for home area."""
    return reports.area_box(_materialize_homes(spark, data_dir, "area_m2"))


def home_area_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homes whose area falls outside the box plot whiskers."""
    return reports.find_area_outliers(
        _materialize_homes(spark, data_dir, *reports.POINT_COLUMNS)
    )


def state_area_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home count and area-price correlation for each state."""
    return reports.rank_states(_load_homes(spark, data_dir))


def state_price_area_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price vs. area scatter plot points for the focus state."""
    return reports.state_points(_load_homes(spark, data_dir))


def home_price_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home count and mean price per quarter-degree grid cell."""
    return reports.aggregate_prices_by_cell(_load_homes(spark, data_dir))


def home_rows_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first `PREVIEW_HOMES` homes, ordered by feed and row number."""
    points = _load_homes(spark, data_dir).select(*reports.POINT_COLUMNS)
    return slice_rows(points, ["feed", "row_no"], PREVIEW_HOMES).select(
        "position", *points.columns
    )


def approx_home_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for area and price, using approximate quartiles."""
    summary = describe(
        _load_homes(spark, data_dir), ["area_m2", "price_usd"], approximate=True
    )
    return summary.withColumnsRenamed(
        {"count": "homes", "min": "minimum", "max": "maximum"}
    )


def _load_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.merge_feeds(*read_inputs(spark, data_dir, *FEEDS))


def _materialize_homes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given home columns for reports that scan them multiple times."""
    return materialize(_load_homes(spark, data_dir).select(*columns))
