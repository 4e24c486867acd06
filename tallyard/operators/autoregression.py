"""Least-squares autoregression for many series or one long series, distributed across blocks.

Each block is reduced to a small triangular factor. Only these factors are shuffled, then merged
in time order. The cumulative factor at the end of a series yields its fit for every order; the
cumulative factor at the start of a block lets that block be backtested independently.

A model table contains the keys, `ar_order`, `fitted_steps` and `coefficients` (the intercept,
then one weight per lag). If the fit is not unique, the minimum-norm solution is used.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tallyard.kernels.lagged import (
    sum_absolute_errors,
    expanding_forecasts,
    fit_orders,
    fitted_values,
    forecast_after_stretches,
    merge_factors,
    build_regression_rows,
    build_rows_for_order,
    summarise_stretch,
)
from tallyard.operators.blocks import SeriesBlocks, array_udf
from tallyard.operators.joins import join_groups, with_group_values
from tallyard.operators.series import SeriesLayout, training_steps

# Errors within this tolerance of the minimum are tied; ties resolve to the lowest order.
ORDER_TIE_TOLERANCE = 1e-9


def fit_autoregression(blocks: SeriesBlocks, order: int) -> DataFrame:
    """Fit an AR model to every series longer than `order` and return the model table."""
    return _fit_series(blocks, [order]).select(
        *blocks.layout.keys,
        lit(order).alias("ar_order"),
        (col("length") - order).alias("fitted_steps"),
        get("_models", 0).alias("coefficients"),
    )


def sweep_orders(blocks: SeriesBlocks, max_order: int) -> DataFrame:
    """Return the model table for orders 1 to `max_order`, with in-sample `mae` and `is_best`.

    Each order is fitted and scored on all steps that have enough lagged values for it.
    """
    keys = blocks.layout.keys

    def compute_block_errors(
        values: np.ndarray, overlap: int, models: np.ndarray
    ) -> list[float]:
        return [
            sum_absolute_errors(values, overlap, coefficients)
            for coefficients in models
        ]

    errors = array_udf(compute_block_errors, "array<double>")(
        blocks.layout.value, "_lead", "_models"
    )
    models_df = _fit_series(blocks, range(1, max_order + 1))
    series_window = Window.partitionBy(*keys)
    is_tied = col("mae") <= F.min("mae").over(series_window) + ORDER_TIE_TOLERANCE
    best_order = expr("min(if(_tied, ar_order, NULL))").over(series_window)
    return (
        _with_models(blocks, models_df.withColumnRenamed("length", "_steps"))
        .select(*keys, "length", "_models", errors.alias("_errors"))
        .select(*keys, "length", inline(arrays_zip("_models", "_errors")))
        .withColumn("ar_order", size("_models") - 1)
        .groupBy(*keys, "ar_order", expr("length - ar_order AS fitted_steps"))
        .agg(first("_models").alias("coefficients"), F.sum("_errors").alias("_error"))
        .withColumn("mae", expr("_error / fitted_steps"))
        .withColumn("_tied", is_tied)
        .withColumn("is_best", col("ar_order") == best_order)
        .drop("_error", "_tied")
    )


def residuals(blocks: SeriesBlocks, models_df: DataFrame) -> DataFrame:
    """Return each model's `actual`, `fitted` and `residual` values as a regular series.

    `models_df` must contain one model per series, fitted on these blocks.
    """
    layout = blocks.layout
    fitted = array_udf(fitted_values, "array<double>")(
        layout.value, "_lead", "coefficients"
    )
    coefficients_df = models_df.selectExpr(
        *layout.keys, "ar_order", "coefficients", "fitted_steps + ar_order AS _steps"
    )
    index = greatest("_lead", "ar_order") + col("_offset")
    actual = get(layout.value, index)
    return (
        _with_models(blocks, coefficients_df)
        .select("*", posexplode(fitted).alias("_offset", "fitted"))
        .select(
            *layout.keys,
            blocks.time_of(index),
            "ar_order",
            actual.alias("actual"),
            "fitted",
            (actual - col("fitted")).alias("residual"),
            (blocks.start() + index - col("ar_order")).alias("position"),
            expr("length - ar_order AS length"),
        )
    )


def forecast_next(blocks: SeriesBlocks, models_df: DataFrame) -> DataFrame:
    """Return a one-step-ahead `forecast` per series from a model table, without refitting.

    The query fails if a model's order exceeds the blocks' lookback. The forecast is null for a
    series shorter than its model's order.
    """
    layout = blocks.layout
    lagged_values = F.slice(reverse(layout.value), 1, blocks.reach)
    inputs_df = blocks.frame.where(col("_block") == blocks.last_block()).select(
        struct(*layout.keys).alias("_series"),
        *layout.keys,
        "length",
        layout.time_at(expr("_first_tick + length")),
        array_prepend(lagged_values, 1.0).alias("_inputs"),
    )
    coefficients_df = models_df.select(
        struct(*layout.keys).alias("_series"), "coefficients"
    )
    terms = transform("coefficients", lambda weight, lag: weight * get("_inputs", lag))
    lookback_error = raise_error(
        f"the blocks look back {blocks.reach} steps, but a model needs more"
    )
    forecast = when(size("coefficients") > blocks.reach + 1, lookback_error).otherwise(
        aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    )
    return inputs_df.join(coefficients_df, "_series").select(
        *layout.keys, "length", layout.time, forecast.alias("forecast")
    )


def walk_forward(
    blocks: SeriesBlocks, order: int | DataFrame, train_fraction: float
) -> DataFrame:
    """Run an expanding-window backtest, returning `actual` and `predicted` for each test step.

    `order` is one order for all series, or a table of per-series `ar_order` within the lookback.
    Each step is predicted from a fit on all earlier actual values, so refits are independent.
    """
    layout = blocks.layout
    train_size = training_steps(train_fraction)
    has_test_steps = (col("_block") + 1) * blocks.size > train_size
    if isinstance(order, int):
        max_order, blocks_df = order, blocks.frame.withColumn("ar_order", lit(order))
    else:
        orders_df = order.select(*layout.keys, "ar_order")
        max_order, blocks_df = blocks.reach, with_group_values(
            blocks.frame, orders_df, layout.keys
        )

    def backtest(
        values: np.ndarray, overlap: int, test_start: int, prefix: list, ar_order: int
    ) -> np.ndarray:
        if ar_order > max_order:
            raise ValueError(
                f"the blocks look back {max_order} steps, but {ar_order} are needed"
            )
        prefix_rows = build_rows_for_order(
            prefix[0].reshape(max_order + 2, -1), prefix[1], ar_order
        )
        train_factor = merge_factors(
            prefix_rows, build_regression_rows(values[:test_start], overlap, ar_order)
        )
        return expanding_forecasts(
            train_factor, build_regression_rows(values, test_start, ar_order)
        )

    prefix_factors_df = _compute_prefix_factors(blocks, max_order).where(has_test_steps)
    test_df = join_groups(
        blocks_df.where(has_test_steps & (train_size > col("ar_order"))),
        prefix_factors_df.select(*layout.keys, "_block", "_before"),
        [*layout.keys, "_block"],
    ).withColumn("_first", greatest("_lead", train_size - blocks.start()).cast("int"))
    input_cols = layout.value, "_lead", "_first", "_before", "ar_order"
    predicted = array_udf(backtest, "array<double>")(*input_cols)
    index = col("_first") + col("_offset")
    return test_df.select(
        "*", posexplode(predicted).alias("_offset", "predicted")
    ).select(
        *layout.keys,
        blocks.time_of(index),
        get(layout.value, index).alias("actual"),
        *(get(name, index).alias(name) for name in blocks.carried),
        "predicted",
    )


def summarise_segments(
    observations_df: DataFrame, layout: SeriesLayout, segment_col: str, order: int
) -> DataFrame:
    """Compute `first_tick`, `last_tick` and a `summary` per series and bounded time segment.

    Each summary depends only on its own segment, so it stays valid until that segment changes.
    """
    steps = sort_array(collect_list(struct(layout.tick().alias("tick"), layout.value)))
    ticks = col("_steps.tick")
    values = col("_steps")[layout.value]
    summary = array_udf(summarise_stretch, "array<array<double>>")(
        ticks, values, lit(order)
    )
    packed_df = observations_df.groupBy(*layout.keys, segment_col).agg(
        steps.alias("_steps")
    )
    tick_bounds = array_min(ticks).alias("first_tick"), array_max(ticks).alias(
        "last_tick"
    )
    return packed_df.select(
        *layout.keys, segment_col, *tick_bounds, summary.alias("summary")
    )


def forecast_from_segments(
    segments_df: DataFrame, layout: SeriesLayout, order: int
) -> DataFrame:
    """Forecast from segment summaries; equivalent to a full-series fit and `forecast_next`."""
    sorted_segments = sort_array(
        collect_list(struct("first_tick", "last_tick", "summary"))
    )
    series_df = segments_df.groupBy(*layout.keys).agg(
        sorted_segments.alias("_all"),
        expr("max(last_tick) - min(first_tick) + 1 AS length"),
        layout.time_at(F.max("last_tick") + 1),
    )
    forecast = array_udf(forecast_after_stretches, "double")(
        "_all.first_tick", "_all.last_tick", "_all.summary", lit(order)
    )
    return series_df.withColumn("forecast", forecast).drop("_all")


def _merge_in_order(
    blocks: SeriesBlocks,
    order: int,
    result_fn: Callable[..., object],
    output_col: str,
    return_type: str,
) -> DataFrame:
    """Cumulatively merge each series' factors in time order, calling `result_fn` on each block.

    `result_fn` receives the cumulative factors excluding and including the block, the series'
    initial values, and whether the block is the last. Its result is stored in `output_col`.
    """
    blocks.require_reach(order)
    keys = blocks.layout.keys
    value_col = blocks.layout.value
    width = order + 2
    passthrough_cols = [*keys, "_block", "length"]
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def compute_block_factor(values: np.ndarray, overlap: int) -> np.ndarray:
        return merge_factors(build_regression_rows(values, overlap, order)).ravel()

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cumulative = initial_values = None
        for batch in batches:
            inputs = batch.select(["_block", "_factor", "_head", "_is_last"]).columns
            rows = zip(
                *(column.to_numpy(zero_copy_only=False) for column in inputs),
                strict=True,
            )
            results = []
            for block_index, factor, head, is_last in rows:
                if block_index == 0:
                    cumulative = np.zeros((width, width))
                    initial_values = head
                prefix = cumulative
                cumulative = merge_factors(cumulative, factor.reshape(width, width))
                results.append(result_fn(prefix, cumulative, initial_values, is_last))
            yield batch.select(passthrough_cols).append_column(
                output_col, pa.array(results, arrow_type)
            )

    factors_df = blocks.frame.select(
        *passthrough_cols,
        array_udf(compute_block_factor, "array<double>")(value_col, "_lead").alias(
            "_factor"
        ),
        F.slice(value_col, 1, order).alias("_head"),
        (col("_block") == blocks.last_block()).alias("_is_last"),
    )
    schema = StructType([factors_df.schema[name] for name in passthrough_cols]).add(
        output_col, spark_type
    )
    partitioned_df = (
        factors_df.repartition(*keys) if keys else factors_df.repartition(1)
    )
    return partitioned_df.sortWithinPartitions(*keys, "_block").mapInArrow(
        merge_partition, schema
    )


def _compute_prefix_factors(blocks: SeriesBlocks, order: int) -> DataFrame:
    """Compute `_before` per block: the merged factor and initial values of preceding blocks."""

    def get_prefix_state(
        prefix: np.ndarray, _: np.ndarray, initial_values: np.ndarray, __: bool
    ) -> list:
        return [prefix.ravel(), initial_values]

    merged_df = _merge_in_order(
        blocks, order, get_prefix_state, "_before", "array<array<double>>"
    )
    exclusive_prefix = expr("if(_block = 0, array(_before[0], array()), _before)")
    return merged_df.withColumn("_before", exclusive_prefix)


def _fit_series(blocks: SeriesBlocks, orders: Sequence[int]) -> DataFrame:
    """Fit each series, returning its `length` and the coefficients per order in `_models`."""

    def solve(
        _: np.ndarray, factor: np.ndarray, initial_values: np.ndarray, is_last: bool
    ) -> list | None:
        return fit_orders(factor, initial_values, orders) if is_last else None

    merged_df = _merge_in_order(
        blocks, max(orders), solve, "_models", "array<array<double>>"
    )
    return merged_df.where(isnotnull("_models") & (col("length") > max(orders))).drop(
        "_block"
    )


def _with_models(blocks: SeriesBlocks, models_df: DataFrame) -> DataFrame:
    """Join models by block to keep long series distributed; `_steps` is the series length."""
    block_indices = sequence(lit(0), blocks.last_block("_steps"))
    replicated_df = models_df.withColumn("_block", explode(block_indices)).drop(
        "_steps"
    )
    return join_groups(blocks.frame, replicated_df, [*blocks.layout.keys, "_block"])
