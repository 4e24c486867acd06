"""Listing filtering, outlier trimming and feature derivation, grouped by source file."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyard.functions.numeric import is_finite
from tallyard.functions.text import matches_glob, path_token, split_coordinates
from tallyard.operators.columns import nullify_non_finite
from tallyard.operators.joins import with_group_values
from tallyard.operators.missing import NullifiedResult, nullify_sparse_columns
from tallyard.operators.quantiles import (
    QuantileMethod,
    exact_quantiles,
    trim_by_quantiles,
)
from tallyard.runtime import materialize
from tallyard.sources.schemas import DOUBLE, LONG, TEXT, struct

FILE = "source_file"
PRICE = "price_aprox_usd"
AREA = "surface_covered_in_m2"

# File and row filters that select the training data.
FILE_PATTERN = "mexico-city-*.csv"
HOLDOUT_MARKER = "test"
PLACE = "Distrito Federal"
PROPERTY_TYPE = "apartment"
PRICE_LIMIT = 100_000

# Per-file thresholds: quantile bounds for trimming by area, and the maximum null fraction.
AREA_QUANTILES = {"area_low": 0.1, "area_high": 0.9}
MAX_NULL_FRACTION = 0.5

# Place paths have the format |borough|state|country|.
_BOROUGH_TOKEN, _PLACE_TOKEN = 1, 2

# Grouping keys for fitting one price model per market.
MARKET_KEYS = ("place", "property_type")

PREPARED_SCHEMA = struct(
    row_no=LONG,
    source_file=TEXT,
    price_aprox_usd=DOUBLE,
    surface_covered_in_m2=DOUBLE,
    lat=DOUBLE,
    lon=DOUBLE,
    borough=TEXT,
    surface_total_in_m2=DOUBLE,
    floor_no=DOUBLE,
    rooms=DOUBLE,
    expenses=DOUBLE,
)

_OPTIONAL_COLUMNS = (
    "lat",
    "lon",
    "borough",
    "surface_total_in_m2",
    "floor_no",
    "rooms",
    "expenses",
)


@dataclass(frozen=True)
class Market:
    """Listing filters for a price model: place path substring, property type and price limit."""

    place: str = PLACE
    property_type: str = PROPERTY_TYPE
    price_limit: float = PRICE_LIMIT


CAPITAL_APARTMENTS = Market()


def is_training_file(column: str, pattern: str = FILE_PATTERN) -> Column:
    """Check whether the file name in `column` matches the pattern and is not a holdout file."""
    return matches_glob(column, pattern) & ~col(column).contains(HOLDOUT_MARKER)


def is_in_market(market: Market = CAPITAL_APARTMENTS) -> Column:
    """Check whether a listing matches the market's place and type and is below its price limit."""
    return (
        col("place_with_parent_names").contains(market.place)
        & (col("property_type") == market.property_type)
        & _is_below_price_limit(market.price_limit)
    )


def prepare(
    listings: DataFrame,
    pattern: str = FILE_PATTERN,
    market: Market = CAPITAL_APARTMENTS,
) -> NullifiedResult:
    """Build the training set in `PREPARED_SCHEMA`, with `row_no` only if the input has it.

    The other price columns are dropped to prevent target leakage.
    """
    return _prepare(
        listings.filter(is_training_file(FILE, pattern) & is_in_market(market))
    )


def with_place(listings: DataFrame) -> DataFrame:
    """Add a `place` column with the state parsed from the place path."""
    return listings.withColumn(
        "place", path_token("place_with_parent_names", _PLACE_TOKEN)
    )


def prepare_markets(
    listings: DataFrame, pattern: str, price_limit: float
) -> NullifiedResult:
    """Apply the `prepare` steps to each market, retaining the input's `MARKET_KEYS` columns."""
    filtered = listings.filter(
        is_training_file(FILE, pattern) & _is_below_price_limit(price_limit)
    )
    return _prepare(filtered.dropna(subset=list(MARKET_KEYS)), MARKET_KEYS)


def with_trim_flags(
    listings: DataFrame, method: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Return all training file rows with per-file area bounds, `is_matched` and `is_kept`."""
    flagged = listings.filter(is_training_file(FILE)).withColumn(
        "is_matched", is_in_market()
    )
    bounds = method(flagged.filter("is_matched"), AREA, AREA_QUANTILES, [FILE])
    is_kept = col("is_matched") & col(AREA).between(*map(col, AREA_QUANTILES))
    return with_group_values(flagged, bounds, [FILE]).withColumn("is_kept", is_kept)


def trim_report(flagged: DataFrame) -> DataFrame:
    """Summarize `with_trim_flags` output per file: rows read, matched and kept, and area bounds."""
    return flagged.groupBy(FILE).agg(
        count("*").alias("rows_read"),
        count_if("is_matched").alias("rows_matched"),
        *(F.max(bound).alias(bound) for bound in AREA_QUANTILES),
        count_if("is_kept").alias("rows_kept"),
    )


def _is_below_price_limit(limit: float) -> Column:
    return (col(PRICE) < limit) & is_finite(PRICE)


def _prepare(listings: DataFrame, keys: Sequence[str] = ()) -> NullifiedResult:
    trimmed = trim_by_quantiles(listings, AREA, *AREA_QUANTILES.values(), [FILE, *keys])
    lat, lon = split_coordinates("lat_lon")
    borough = path_token("place_with_parent_names", _BOROUGH_TOKEN)
    derived = trimmed.withColumns({"lat": lat, "lon": lon, "borough": borough})
    projected = derived.select(
        *(name for name in PREPARED_SCHEMA.names if name in derived.columns), *keys
    )
    cleaned = materialize(nullify_non_finite(projected))
    return nullify_sparse_columns(
        cleaned, _OPTIONAL_COLUMNS, [FILE, *keys], MAX_NULL_FRACTION
    )
