"""Exploratory analysis of severe damage among each district's labelled buildings."""

from pyspark.sql import DataFrame

from tallyard.operators.charts import box_stats
from tallyard.operators.statistics import class_balance, rank_group_means
from tallyard.plans.buildings.labelling import LABEL


def compute_class_balance(labelled_df: DataFrame) -> DataFrame:
    """Compute class proportions and majority-class baseline accuracy per district."""
    return class_balance(labelled_df, LABEL, ["district_id"])


def plinth_boxes(labelled_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of plinth area per district and class."""
    return box_stats(labelled_df, "plinth_area_sq_ft", ["district_id", LABEL])


def roof_rates(labelled_df: DataFrame) -> DataFrame:
    """Rank each district's roof types by ascending severe damage rate."""
    ranked_df = rank_group_means(labelled_df, "roof_type", LABEL, ["district_id"])
    return ranked_df.withColumnRenamed("mean", "severe_rate")
