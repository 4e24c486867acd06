"""Entry points of the apartment pricing workflow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyard.functions.numeric import is_finite
from tallyard.models.linear import LinearModel
from tallyard.models.metrics import mean_baseline
from tallyard.models.ridge import fit_ridge_per_group
from tallyard.operators.quantiles import approx_quantiles
from tallyard.plans.listings import pricing
from tallyard.plans.listings.incremental import ListingStore
from tallyard.plans.listings.preparation import (
    AREA,
    AREA_QUANTILES,
    CAPITAL_APARTMENTS,
    FILE_PATTERN,
    MARKET_KEYS,
    PREPARED_SCHEMA,
    PRICE,
    PRICE_LIMIT,
    Market,
    is_in_market,
    is_training_file,
    prepare,
    prepare_markets,
    trim_report,
    with_place,
    with_trim_flags,
)
from tallyard.runtime import run_concurrently
from tallyard.sources.csv_files import infer_file_schemas, store_csv_lines
from tallyard.sources.lines import read_lines
from tallyard.sources.schemas import (
    APARTMENT_LISTINGS,
    APARTMENT_SCORING,
    LISTING_FILE,
    ROW_NO,
)
from tallyard.sources.store import write_table, write_tables
from tallyard.sources.tables import read_table


def run_schema_check(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Infer the schema of each CSV file in a folder and write the results to `file_schemas`."""
    return write_table(
        infer_file_schemas(read_lines(spark, folder)), f"{output}/file_schemas"
    )


def run_ingest(
    spark: SparkSession, folder: str, output: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Ingest a folder of listing CSV files into `raw_listings`; bad lines go to `quarantine`."""
    lines = read_lines(spark, folder, is_training_file("file_name", pattern))
    return store_csv_lines(lines, LISTING_FILE, output, "raw_listings")


def run_preparation(
    spark: SparkSession,
    listings: str,
    output: str,
    pattern: str = FILE_PATTERN,
    market: Market = CAPITAL_APARTMENTS,
) -> DataFrame:
    """Write the training table to `listings`, dropping columns that are sparse in every file.

    The returned DataFrame includes those columns as nulls to keep its schema stable.
    """
    prepared = prepare(read_table(spark, listings, APARTMENT_LISTINGS), pattern, market)
    return write_table(prepared.without_sparse(), f"{output}/listings").to(
        PREPARED_SCHEMA
    )


def run_delivery(
    spark: SparkSession,
    listings: str,
    output: str,
    delivery: str,
    market: Market = CAPITAL_APARTMENTS,
) -> DataFrame:
    """Merge a batch of complete files, identified by `delivery`, into the prepared listings."""
    store = ListingStore(spark, output)
    store.add(read_table(spark, listings, APARTMENT_LISTINGS), delivery, market)
    return store.read()


def run_approximate_trim(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Trim area outliers using each file's approximate quantiles.

    Writes the remaining `listings` and a per-file `trim_report`, and returns the report.
    """
    raw_df = read_table(spark, listings, APARTMENT_LISTINGS)
    flagged_df = with_trim_flags(
        raw_df.filter(is_in_market() & is_finite(AREA)), approx_quantiles
    )
    outputs = write_tables(
        spark,
        output,
        listings=lambda: flagged_df.filter("is_kept").drop(
            "is_matched", "is_kept", *AREA_QUANTILES
        ),
        trim_report=lambda: trim_report(flagged_df).drop("rows_read"),
    )
    return outputs["trim_report"]


def run_training(
    spark: SparkSession,
    listings: str,
    output: str,
    pattern: str = FILE_PATTERN,
    market: Market = CAPITAL_APARTMENTS,
) -> DataFrame:
    """Train and save the price `model` for later scoring, and return its terms."""
    train_df = prepare(
        read_table(spark, listings, APARTMENT_LISTINGS), pattern, market
    ).rows
    model = pricing.fit_price_model(train_df)
    model.save(f"{output}/model")
    return model.terms()


def run_scoring(
    spark: SparkSession, model: str, scoring: str, output: str
) -> DataFrame:
    """Score new apartments with a saved price model, without refitting, and write `predictions`."""
    scoring_df = read_table(spark, scoring, APARTMENT_SCORING)
    predictions_df = pricing.predict_prices(LinearModel.load(spark, model), scoring_df)
    return write_table(predictions_df, f"{output}/predictions")


def run_market_models(
    spark: SparkSession,
    listings: str,
    output: str,
    pattern: str = FILE_PATTERN,
    price_limit: float = PRICE_LIMIT,
    place: str | None = None,
    property_type: str | None = None,
) -> DataFrame:
    """Fit a ridge model per place and property type; write `listings`, `models` and `scorecard`.

    `place` and `property_type` optionally filter the markets.
    """
    listings_df = with_place(read_table(spark, listings, APARTMENT_LISTINGS))
    for key, value in zip(MARKET_KEYS, (place, property_type), strict=True):
        listings_df = (
            listings_df if value is None else listings_df.filter(col(key) == value)
        )
    train_df = write_table(
        prepare_markets(listings_df, pattern, price_limit).rows, f"{output}/listings"
    )
    models = fit_ridge_per_group(train_df, pricing.FEATURES, PRICE, MARKET_KEYS)
    scorecard_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            pricing.build_market_scorecard(models, train_df), f"{output}/scorecard"
        ),
        lambda: models.save(f"{output}/models"),
    )
    return scorecard_df


def run_pricing(
    spark: SparkSession,
    listings: str,
    scoring: str,
    output: str,
    pattern: str = FILE_PATTERN,
    market: Market = CAPITAL_APARTMENTS,
) -> DataFrame:
    """Train and save the `model`; write `predictions`, `coefficients`, `baseline` and plot data."""
    scoring_df = read_table(spark, scoring, APARTMENT_SCORING)
    train_df = prepare(
        read_table(spark, listings, APARTMENT_LISTINGS), pattern, market
    ).rows
    predictions_df, _ = run_concurrently(
        spark,
        lambda: _train_and_score(train_df, scoring_df, output),
        lambda: write_tables(
            spark,
            output,
            baseline=lambda: mean_baseline(train_df, PRICE),
            price_histogram=lambda: pricing.price_histogram(train_df),
            price_by_area=lambda: train_df.select(ROW_NO, AREA, PRICE),
            price_by_location=lambda: pricing.aggregate_prices_by_cell(train_df),
        ),
    )
    return predictions_df


def run_pricing_from_files(
    spark: SparkSession,
    folder: str,
    scoring: str,
    output: str,
    pattern: str = FILE_PATTERN,
    market: Market = CAPITAL_APARTMENTS,
) -> DataFrame:
    """Ingest and prepare a folder of CSV files, train the price model and write `predictions`."""
    scoring_df = read_table(spark, scoring, APARTMENT_SCORING)
    train_df = prepare(run_ingest(spark, folder, output, pattern), pattern, market).rows
    model, row_count = run_concurrently(
        spark, lambda: pricing.fit_price_model(train_df), train_df.count
    )
    predictions_df = pricing.predict_prices(model, scoring_df)
    result_df = predictions_df.withColumn(
        "training_rows", lit(row_count).cast("bigint")
    )
    return write_table(result_df, f"{output}/predictions")


def _train_and_score(
    train_df: DataFrame, scoring_df: DataFrame, output: str
) -> DataFrame:
    spark = train_df.sparkSession
    model = pricing.fit_price_model(train_df)
    outputs, _ = run_concurrently(
        spark,
        lambda: write_tables(
            spark,
            output,
            predictions=lambda: pricing.predict_prices(model, scoring_df),
            coefficients=model.ranked_terms,
        ),
        lambda: model.save(f"{output}/model"),
    )
    return outputs["predictions"]
