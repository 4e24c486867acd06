"""Reports on the `apartment_listings` of a data folder and the tables that go with them."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.profile import estimate_cardinalities, sparse_column_report
from tallyard.operators.sampling import uniform_sample
from tallyard.plans.listings import jobs, preparation, pricing
from tallyard.plans.listings.preparation import AREA, FILE, PRICE
from tallyard.runtime import make_scratch_path
from tallyard.sources.csv_files import infer_file_schemas
from tallyard.sources.schemas import ROW_NO
from tallyard.sources.tables import input_path, read_input

TOP_FEATURES = 10
SAMPLE_SIZE, SAMPLE_SEED = 1000, 42


def prepare_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and trim the listings, derive features, and write the training table."""
    listings_path = input_path(data_dir, "apartment_listings")
    return jobs.run_preparation(
        spark, listings_path, make_scratch_path(spark, "listings")
    )


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pricing job: save a ridge model and write predictions for new apartments."""
    listings_path = input_path(data_dir, "apartment_listings")
    scoring_path = input_path(data_dir, "apartment_scoring")
    return jobs.run_pricing(
        spark, listings_path, scoring_path, make_scratch_path(spark, "pricing")
    )


def place_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one price model per place and property type, and compare each with its baseline."""
    listings_path = input_path(data_dir, "apartment_listings")
    return jobs.run_market_models(
        spark, listings_path, make_scratch_path(spark, "markets")
    )


def price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's intercept and coefficients, ranked by magnitude."""
    return pricing.fit_price_model(
        _load_prepared_listings(spark, data_dir)
    ).ranked_terms()


def price_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's most and least influential features."""
    return pricing.fit_price_model(
        _load_prepared_listings(spark, data_dir)
    ).extreme_weights(TOP_FEATURES)


def price_model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MAE of the price model and the mean baseline, overall and per borough."""
    prepared = _load_prepared_listings(spark, data_dir)
    return pricing.compute_errors_by_borough(
        pricing.fit_price_model(prepared), prepared
    )


def encode_scoring_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply mean imputation and one-hot encoding, fitted on the training set, to new apartments."""
    apartments = read_input(spark, data_dir, "apartment_scoring")
    return pricing.encode_apartments(
        _load_prepared_listings(spark, data_dir), apartments
    )


def listing_trim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's area bounds and row counts after filtering and trimming."""
    return preparation.trim_report(
        preparation.with_trim_flags(_read_listings(spark, data_dir))
    )


def approx_listing_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim by approximate quantiles, write the retained listings and return the trim report."""
    listings_path = input_path(data_dir, "apartment_listings")
    return jobs.run_approximate_trim(
        spark, listings_path, make_scratch_path(spark, "trimmed")
    )


def listing_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw columns that exceed the maximum null fraction, per file and across all files."""
    listings = _read_listings(spark, data_dir).drop(ROW_NO)
    return sparse_column_report(listings, [FILE], preparation.MAX_NULL_FRACTION)


def approx_listing_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column to detect near-constant and ID-like columns."""
    return estimate_cardinalities(_read_listings(spark, data_dir).drop(ROW_NO))


def listing_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of prepared listings, small enough to plot."""
    points = _load_prepared_listings(spark, data_dir).select(
        ROW_NO, AREA, PRICE, "lat", "lon"
    )
    return uniform_sample(points, [ROW_NO], SAMPLE_SIZE, SAMPLE_SEED)


def listing_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of the price model's target."""
    return pricing.price_histogram(_load_prepared_listings(spark, data_dir))


def listing_price_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean price of prepared listings per grid cell."""
    return pricing.aggregate_prices_by_cell(_load_prepared_listings(spark, data_dir))


def infer_listing_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types to detect schema drift before files are combined."""
    return infer_file_schemas(read_input(spark, data_dir, "listing_csv_lines"))


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "apartment_listings")


def _load_prepared_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.prepare(_read_listings(spark, data_dir)).rows
