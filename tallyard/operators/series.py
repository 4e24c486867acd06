"""Regular time series: resampling, gap filling, lags, rolling means and chronological splits.

A regular series has one row per key and time step, with a 0-based `position` and the series'
`length`. `fill_gaps` produces one, and downstream operators expect one. They process blocks
of `BLOCK_STEPS` steps, so no task has to hold a long series.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    first,
    floor,
    greatest,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tallyard.functions.clock import from_tick, to_tick
from tallyard.functions.numeric import is_finite
from tallyard.limits import BLOCK_STEPS, GROUP_ROWS
from tallyard.operators.joins import join_groups
from tallyard.runtime import measure


@dataclass(frozen=True)
class SeriesLayout:
    """The key, time and value columns of a time series, and its step interval."""

    keys: tuple[str, ...]
    time: str
    value: str
    step_seconds: int = 3600

    def tick(self) -> Column:
        """Convert the time column to a step index (tick)."""
        return to_tick(self.time, self.step_seconds)

    def time_at(self, tick: Column) -> Column:
        """Convert a step index back to the time column."""
        return from_tick(tick, self.step_seconds).alias(self.time)


def resample(readings_df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Aggregate finite values per series and step into a count (`readings`), `total` and mean.

    The time column must already be truncated to the start of each reading's step.
    """
    initial_aggregates = {"readings": lit(1), "total": col(layout.value)}
    return combine_steps(
        readings_df.filter(is_finite(layout.value)).withColumns(initial_aggregates),
        layout,
    )


def combine_steps(partials_df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Merge partial `resample` results from disjoint readings into the overall result."""
    return (
        partials_df.groupBy(*layout.keys, layout.time)
        .agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))
        .withColumn(layout.value, expr("total / readings"))
    )


def fill_gaps(observed_df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Forward-fill each series from its first to its last observation, making it regular.

    Missing steps have `is_filled` set and take the last observed value, regardless of gap
    length. Any other columns of `observed_df` are null in those rows.
    """
    extra_cols = [
        c
        for c in observed_df.columns
        if c not in (*layout.keys, layout.time, layout.value)
    ]
    steps = measure(
        observed_df.select(
            *layout.keys, layout.tick().alias("_tick"), layout.value, *extra_cols
        ),
        span=expr("max(_tick) - min(_tick)"),
    )
    is_short = (steps.metrics["span"] or 0) < GROUP_ROWS.of(observed_df)
    ranges_df = (_compute_fill_ranges if is_short else _compute_fill_ranges_by_block)(
        steps.frame, layout.keys
    )
    return ranges_df.withColumn(
        "_step", expr("explode(sequence(_from, _through))")
    ).select(
        *layout.keys,
        layout.time_at(col("_step")),
        layout.value,
        expr("_step > _tick AS is_filled"),
        *(when(expr("_step = _tick"), col(name)).alias(name) for name in extra_cols),
        expr("_step - _first AS position"),
        expr("_last - _first + 1 AS length"),
    )


def _compute_fill_ranges(steps: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add each observation's forward-fill tick range, and its series' first and last tick."""
    time_window = Window.partitionBy(*keys).orderBy("_tick")
    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return steps.withColumns(
        {
            "_from": col("_tick"),
            "_through": coalesce(lead("_tick").over(time_window) - 1, "_tick"),
            "_first": F.min("_tick").over(unbounded_window),
            "_last": F.max("_tick").over(unbounded_window),
        }
    )


def _compute_fill_ranges_by_block(steps: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Compute fill ranges for long series; series-wide windows process only one row per block."""
    size = BLOCK_STEPS.of(steps)
    steps = steps.withColumn("_block", floor(col("_tick") / size))
    series_window = Window.partitionBy(*keys).orderBy("_block")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bounds_df = (
        steps.groupBy(*keys, "_block")
        .agg(F.min("_tick").alias("_first"), F.max("_tick").alias("_last"))
        .withColumns(
            {
                "_resumes": lead("_first").over(series_window),
                "_first": F.min("_first").over(unbounded_window),
                "_last": F.max("_last").over(unbounded_window),
            }
        )
    )
    next_tick = lead("_tick").over(Window.partitionBy(*keys, "_block").orderBy("_tick"))
    return (
        join_groups(steps, bounds_df, [*keys, "_block"])
        .withColumn("_through", coalesce(coalesce(next_tick, "_resumes") - 1, "_tick"))
        # Split long gaps at block boundaries and repartition before exploding them into rows.
        .withColumn(
            "_piece", expr(f"explode(sequence(_block, floor(_through / {size})))")
        )
        .repartition(*keys, "_piece")
        .withColumns(
            {
                "_from": expr(f"greatest(_tick, _piece * {size})"),
                "_through": expr(f"least(_through, (_piece + 1) * {size} - 1)"),
            }
        )
    )


def training_steps(train_fraction: float) -> Column:
    """Return the number of leading steps used for training; the rest form the test set."""
    ratio = Fraction(train_fraction).limit_denominator()
    return expr(f"length * {ratio.numerator} div {ratio.denominator}")


def training_part(series_df: DataFrame, train_fraction: float) -> DataFrame:
    """Return the first `train_fraction` of each series as a regular series."""
    return series_df.withColumn("length", training_steps(train_fraction)).filter(
        "position < length"
    )


def holdout_spans(
    observed_df: DataFrame, layout: SeriesLayout, train_fraction: float
) -> DataFrame:
    """Compute each series' `first_test` and `last_test` times from its min and max time only."""
    bounds_df = observed_df.groupBy(*layout.keys).agg(
        to_tick(F.min(layout.time), layout.step_seconds).alias("_first"),
        F.max(layout.time).alias("last_test"),
    )
    length = to_tick("last_test", layout.step_seconds) - col("_first") + 1
    first_test = layout.time_at(col("_first") + training_steps(train_fraction))
    return bounds_df.withColumn("length", length).select(
        *layout.keys, first_test.alias("first_test"), "last_test"
    )


def block_size(series_df: DataFrame, lookback: int) -> int:
    """Return the steps per block, sized so `lookback` never extends past the previous block."""
    return max(BLOCK_STEPS.of(series_df), lookback)


def build_overlapping_blocks(series_df: DataFrame, lookback: int) -> DataFrame:
    """Add `_block` and copy each block's last `lookback` rows to the next, flagged `_borrowed`."""
    size = block_size(series_df, lookback)
    block_index = f"position div {size}"
    is_overlap = f"position % {size} >= {size - lookback} AND ({block_index} + 1) * {size} < length"
    is_copy = expr(f"explode(if({is_overlap}, array(false, true), array(false)))")
    return series_df.withColumn("_borrowed", is_copy).withColumn(
        "_block", expr(f"{block_index} + int(_borrowed)")
    )


def _block_window(layout: SeriesLayout) -> WindowSpec:
    return Window.partitionBy(*layout.keys, "_block").orderBy("position")


def build_lag_matrix(
    series_df: DataFrame, layout: SeriesLayout, num_lags: int
) -> DataFrame:
    """Add a `lags` array of lags 1 to `num_lags`, dropping rows with insufficient history."""
    window = _block_window(layout)
    lags = array(
        *(F.lag(layout.value, lag).over(window) for lag in range(1, num_lags + 1))
    )
    return (
        build_overlapping_blocks(series_df, num_lags)
        .withColumn("lags", lags)
        .filter(f"NOT _borrowed AND position >= {num_lags}")
        .drop("_block", "_borrowed")
    )


def rolling_mean(series_df: DataFrame, layout: SeriesLayout, steps: int) -> DataFrame:
    """Add `rolling_mean` over a trailing window of `steps` rows; null until the window is full.

    Spark recomputes a sliding frame for every row. Combining partial sums over short chunks
    takes about 2 * sqrt(steps) additions. Unlike differencing cumulative sums, it also prevents
    an extreme value from causing precision loss in later windows.
    """
    window = _block_window(layout)
    chunk_size = math.isqrt(steps)
    chunked_steps = steps - steps % chunk_size
    terms = [
        F.lag("_stretch", lag).over(window)
        for lag in range(chunk_size, chunked_steps, chunk_size)
    ]
    terms += [
        F.lag(layout.value, lag).over(window) for lag in range(chunked_steps, steps)
    ]
    mean = sum(terms, col("_stretch")) / steps
    return (
        build_overlapping_blocks(series_df, steps - 1)
        .withColumn(
            "_stretch", F.sum(layout.value).over(window.rowsBetween(1 - chunk_size, 0))
        )
        .withColumn("rolling_mean", when(col("position") >= steps - 1, mean))
        .filter("NOT _borrowed")
        .drop("_block", "_borrowed", "_stretch")
    )


def get_latest_rolling_mean(
    observed_df: DataFrame, layout: SeriesLayout, steps: int
) -> DataFrame:
    """Return each series' latest time, value and `rolling_mean` directly from `resample` output.

    Only the last `steps` observations can affect the result, regardless of what arrives later.
    They are returned in `recent`, which is all the state an incremental update needs.
    """
    newest_first = Window.partitionBy(*layout.keys).orderBy(desc("_tick"))
    window_start = first("_tick").over(newest_first) - (steps - 1)
    next_tick = coalesce(F.lag("_tick").over(newest_first), col("_tick") + 1)
    mean = F.sum(col(layout.value) * col("_covers")) / steps
    return (
        observed_df.withColumn("_tick", layout.tick())
        .withColumn("_age", row_number().over(newest_first))
        .filter(col("_age") <= steps)
        .withColumn(
            "_covers", greatest(next_tick - greatest("_tick", window_start), lit(0))
        )
        .groupBy(*layout.keys)
        .agg(
            F.max(layout.time).alias(layout.time),
            max_by(layout.value, "_tick").alias(layout.value),
            when(F.sum("_covers") == steps, mean).alias("rolling_mean"),
            collect_list(struct(layout.time, "readings", "total")).alias("recent"),
        )
    )
