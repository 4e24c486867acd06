"""Profiles of the flat input tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyard.operators.columns import union_all
from tallyard.operators.profile import profile_columns
from tallyard.runtime import run_concurrently
from tallyard.sources.tables import input_path, read_table

CSV_INPUTS = (
    "candidates",
    "home_feed_usd",
    "home_feed_brl",
    "apartment_listings",
    "apartment_scoring",
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of every CSV input table."""

    def profile(name: str) -> DataFrame:
        profile_df = profile_columns(read_table(spark, input_path(data_dir, name)))
        return profile_df.select(lit(name).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, *(partial(profile, name) for name in CSV_INPUTS))
    )
