"""Streaming inference with saved models, run per micro-batch to handle skewed categories."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tallyard.models.linear import LinearModel
from tallyard.models.tree import TreeModel
from tallyard.plans.buildings.classifiers import predict_damage
from tallyard.plans.listings.pricing import predict_prices
from tallyard.sources.schemas import (
    APARTMENT_SCORING,
    BUILDING_SCORING,
    DOUBLE,
    INT,
    LONG,
    struct,
)
from tallyard.sources.store import AppendTable
from tallyard.streaming.inbox import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    stream_table,
)


def start_price_scoring(
    spark: SparkSession,
    model: str,
    inbox: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score incoming apartments with a saved price model and append to `predicted_prices`."""
    predict = partial(predict_prices, LinearModel.load(spark, model))
    return _score(
        inbox, APARTMENT_SCORING, predict, predicted_prices(spark, output), pace
    )


def start_damage_scoring(
    spark: SparkSession,
    model: str,
    inbox: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Classify incoming buildings with a saved decision tree and append to `predicted_damage`."""
    predict = partial(predict_damage, TreeModel.load(spark, model))
    return _score(
        inbox, BUILDING_SCORING, predict, predicted_damage(spark, output), pace
    )


def predicted_prices(spark: SparkSession, output: str) -> AppendTable:
    """Return the output table of `start_price_scoring`."""
    schema = struct(row_no=LONG, predicted_price_usd=DOUBLE)
    return AppendTable(spark, f"{output}/predicted_prices", schema)


def predicted_damage(spark: SparkSession, output: str) -> AppendTable:
    """Return the output table of `start_damage_scoring`."""
    schema = struct(row_no=LONG, b_id=LONG, predicted_severe=INT)
    return AppendTable(spark, f"{output}/predicted_damage", schema)


def _score(
    inbox: str,
    schema: StructType,
    predict: Callable[[DataFrame], DataFrame],
    table: AppendTable,
    pace: TriggerConfig,
) -> StreamingQuery:
    def append_predictions(batch_df: DataFrame, label: str) -> None:
        table.append(predict(batch_df), label)

    stream_df = stream_table(table.spark, inbox, schema, pace)
    return for_each_batch(stream_df, [table], pace, append_predictions, [schema])
