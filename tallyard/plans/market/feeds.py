"""Normalize the two home feeds to a common schema.

Feed 1 has USD prices, coordinates and a place path as strings. Feed 2 is typed and priced in
BRL. Merging and row validation support both batch and streaming DataFrames.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from tallyard.functions.numeric import is_finite
from tallyard.functions.text import (
    is_coordinate_pair,
    parse_currency,
    path_token,
    split_coordinates,
)
from tallyard.operators.columns import float_columns
from tallyard.operators.missing import any_null

BRL_PER_USD = 3.19

# Place paths have the format |country|state|town|.
_STATE_TOKEN_INDEX = 2

KEPT, MISSING_VALUE = "kept", "missing_value"

_HOME_COLUMNS = (
    "row_no",
    "property_type",
    "region",
    "state",
    "lat",
    "lon",
    "area_m2",
    "price_usd",
)


def merge_feeds(usd: DataFrame, brl: DataFrame, rate: float = BRL_PER_USD) -> DataFrame:
    """Union the complete, parsable rows of both feeds, with USD prices and a `feed` column."""
    lat, lon = split_coordinates("lat_lon")
    price = parse_currency("price_usd")
    state = path_token("place_with_parent_names", _STATE_TOKEN_INDEX)
    parsable = usd.filter(
        _is_complete(usd) & is_coordinate_pair("lat_lon") & isnotnull(price)
    )
    usd_homes = parsable.withColumns(
        {"state": state, "lat": lat, "lon": lon, "price_usd": price}
    )
    brl_homes = brl.filter(_is_complete(brl)).withColumn(
        "price_usd", col("price_brl") / rate
    )
    return usd_homes.select(lit(1).alias("feed"), *_HOME_COLUMNS).unionByName(
        brl_homes.select(lit(2).alias("feed"), *_HOME_COLUMNS)
    )


def get_unparsable_rows(usd: DataFrame) -> DataFrame:
    """Return complete raw feed 1 rows whose coordinates or price fail to parse, with a `reason`."""
    validated = usd.withColumn("reason", _usd_outcome(usd))
    return validated.filter(~col("reason").isin(KEPT, MISSING_VALUE))


def count_feed_outcomes(usd: DataFrame, brl: DataFrame) -> DataFrame:
    """Compute the count and fraction of kept, incomplete and unparsable rows in each feed."""
    outcomes = usd.select(
        lit(1).alias("feed"), _usd_outcome(usd).alias("outcome")
    ).union(brl.select(lit(2), when(_is_complete(brl), KEPT).otherwise(MISSING_VALUE)))
    counts = outcomes.groupBy("feed", "outcome").agg(count("*").alias("row_count"))
    feed_total = F.sum("row_count").over(Window.partitionBy("feed"))
    return counts.withColumn("share", col("row_count") / feed_total)


def _is_complete(feed: DataFrame) -> Column:
    return reduce(and_, map(is_finite, float_columns(feed)), ~any_null(feed.columns))


def _usd_outcome(usd: DataFrame) -> Column:
    return (
        when(~_is_complete(usd), MISSING_VALUE)
        .when(~is_coordinate_pair("lat_lon"), "bad_coordinates")
        .when(isnull(parse_currency("price_usd")), "bad_price")
        .otherwise(KEPT)
    )
