"""Entry points of the home market workflow."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.models.encoding import Features
from tallyard.models.metrics import mean_absolute_error, mean_baseline
from tallyard.models.ridge import fit_ridge
from tallyard.operators.columns import require_columns
from tallyard.operators.joins import with_group_values
from tallyard.plans.market import reports
from tallyard.plans.market.feeds import BRL_PER_USD, merge_feeds, get_unparsable_rows
from tallyard.runtime import run_concurrently
from tallyard.sources.schemas import HOME_FEED_BRL, HOME_FEED_USD
from tallyard.sources.store import write_tables
from tallyard.sources.tables import read_table

HOME_FEATURES = Features(
    ("area_m2", "lat", "lon"), ("property_type", "region", "state")
)


def run_merge(
    spark: SparkSession,
    usd_feed: str,
    brl_feed: str,
    output: str,
    rate: float = BRL_PER_USD,
) -> DataFrame:
    """Write the merged feeds to `homes` and the unparsable rows to `quarantine`."""
    usd = read_table(spark, usd_feed, HOME_FEED_USD)
    brl = read_table(spark, brl_feed, HOME_FEED_BRL)
    tables = write_tables(
        spark,
        output,
        homes=lambda: merge_feeds(usd, brl, rate),
        quarantine=lambda: get_unparsable_rows(usd),
    )
    return tables["homes"]


def run_market_report(
    spark: SparkSession,
    usd_feed: str,
    brl_feed: str,
    output: str,
    rate: float = BRL_PER_USD,
    region: str = reports.FOCUS_REGION,
    state: str = reports.FOCUS_STATE,
) -> DataFrame:
    """Merge the feeds, then write the market `report` and its chart tables."""
    homes = run_merge(spark, usd_feed, brl_feed, output, rate)
    tables = write_tables(
        spark,
        output,
        report=lambda: reports.build_summary_report(homes, region),
        area_box=lambda: reports.area_box(homes),
        price_histogram=lambda: reports.price_histogram(homes),
        map_points=lambda: homes.select("feed", "row_no", "lat", "lon", "price_usd"),
        state_points=lambda: reports.state_points(homes, region, state),
    )
    return tables["report"]


def run_price_model(
    spark: SparkSession,
    usd_feed: str,
    brl_feed: str,
    output: str,
    rate: float = BRL_PER_USD,
    features: Features = HOME_FEATURES,
) -> DataFrame:
    """Fit and save a ridge price `model`, and write `coefficients`, `baseline` and `error`.

    Returns the model's terms, with the training MAE over all homes on every row.
    """
    homes = run_merge(spark, usd_feed, brl_feed, output, rate)
    require_columns(homes.drop("price_usd"), features.names, "a home")
    model = fit_ridge(homes, features, "price_usd")
    train_mae = mean_absolute_error("price_usd", "predicted").alias("train_mae")
    tables, _ = run_concurrently(
        spark,
        lambda: write_tables(
            spark,
            output,
            coefficients=model.ranked_terms,
            baseline=lambda: mean_baseline(homes, "price_usd"),
            error=lambda: model.predict(homes, "predicted").agg(train_mae),
        ),
        lambda: model.save(f"{output}/model"),
    )
    return with_group_values(
        tables["coefficients"].drop("position"), tables["error"], keys=()
    )
