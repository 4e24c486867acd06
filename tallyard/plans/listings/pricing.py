"""Price model training, scoring, baseline evaluation and chart data for prepared listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, grouping, when

from tallyard.models.encoding import (
    Features,
    encode_one_hot,
    fit_means,
    fit_ordinal_codes,
    impute_means,
)
from tallyard.models.linear import GroupModels, LinearModel
from tallyard.models.metrics import mean_absolute_error, with_mean_prediction
from tallyard.models.ridge import fit_ridge
from tallyard.operators.charts import histogram, map_cells
from tallyard.operators.columns import align_columns
from tallyard.plans.listings.preparation import AREA, PRICE
from tallyard.runtime import run_concurrently
from tallyard.sources.schemas import ROW_NO

FEATURES = Features(numbers=(AREA, "lat", "lon"), texts=("borough",))
PREDICTION = "predicted_price_usd"

MAP_CELL_DEGREES = 1 / 128


def fit_price_model(prepared: DataFrame) -> LinearModel:
    """Fit a ridge regression of price on area, location and borough."""
    return fit_ridge(prepared, FEATURES, PRICE)


def predict_prices(model: LinearModel, apartments: DataFrame) -> DataFrame:
    """Predict the price of each apartment."""
    return model.predict(apartments, PREDICTION).select(ROW_NO, PREDICTION)


def encode_apartments(prepared: DataFrame, apartments: DataFrame) -> DataFrame:
    """Impute and one-hot encode apartments using means and boroughs fitted on `prepared`."""
    means, borough_codes = run_concurrently(
        prepared.sparkSession,
        lambda: fit_means(prepared, FEATURES.numbers),
        lambda: fit_ordinal_codes(prepared, FEATURES.texts, seen_by=ROW_NO),
    )
    imputed = impute_means(align_columns(apartments, [ROW_NO], FEATURES.names), means)
    return encode_one_hot(imputed, "borough", borough_codes, "borough_indicators").drop(
        "borough"
    )


def compute_errors_by_borough(model: LinearModel, prepared: DataFrame) -> DataFrame:
    """Compute the MAE of the model and the global mean baseline, overall and per borough."""
    scored = model.predict(with_mean_prediction(prepared, PRICE), PREDICTION)
    errors = scored.rollup("borough").agg(
        when(grouping("borough") == 1, "all").otherwise("borough").alias("scope"),
        *_error_metrics(),
    )
    return errors.filter("listings > 0").select("scope", *errors.drop("scope").columns)


def build_market_scorecard(models: GroupModels, prepared: DataFrame) -> DataFrame:
    """Report listing count, mean price, baseline and model MAE, and area coefficient per market."""
    scored = models.predict(
        with_mean_prediction(prepared, PRICE, models.keys), PREDICTION
    )
    errors = scored.groupBy(*models.keys).agg(*_error_metrics())
    area_terms = models.terms.filter(col("feature") == AREA)
    coefficients = area_terms.select(
        *models.keys, col("coefficient").alias("area_coefficient")
    )
    return errors.join(coefficients, list(models.keys))


def price_histogram(prepared: DataFrame) -> DataFrame:
    """Count listings in ten equal-width price bins."""
    return histogram(prepared, PRICE, into="listings")


def aggregate_prices_by_cell(
    prepared: DataFrame, degrees: float = MAP_CELL_DEGREES
) -> DataFrame:
    """Compute listing count and mean price per grid cell (about 850 m wide by default)."""
    mean_price = avg(PRICE).alias("mean_price_usd")
    return map_cells(prepared, degrees, count("*").alias("listings"), mean_price)


def _error_metrics() -> list[Column]:
    return [
        count("*").alias("listings"),
        avg(PRICE).alias("mean_price_usd"),
        mean_absolute_error(PRICE, "mean_guess").alias("baseline_mae"),
        mean_absolute_error(PRICE, PREDICTION).alias("model_mae"),
    ]
