"""Exact and approximate quantiles per group, and quantile-based trimming.

Spark's exact `percentile` holds a whole group in one task. `exact_quantiles` uses a histogram
search instead: it counts values in narrow buckets, keeps the buckets containing a target rank,
subdivides them while they are large, and sorts only the remainder. Only the counts and the final
buckets are shuffled. Coarse values such as whole square metres need one pass and others need two,
unless more than `GROUP_ROWS` rows lie within 0.1% of a quantile.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, percentile_approx, posexplode

from tallyard.functions.numeric import is_finite
from tallyard.limits import GROUP_ROWS
from tallyard.operators.joins import join_lookup, with_group_values
from tallyard.runtime import measure

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

QuantileMethod = Callable[
    [DataFrame, str, Mapping[str, float], Sequence[str]], DataFrame
]

# The initial buckets are logarithmic bands, which need no bounds; 1.5 million cover all doubles.
_BAND = "bigint(signum(_value)) * floor(log1p(abs(_value)) * 1024)"
_SLOT = "if(_low < _high, floor((_value - _low) / (_high - _low) * 4096), 0)"
_SKETCH_ACCURACY = 10_000


def sketched_quantiles(value: str, shares: Mapping[str, float]) -> list[Column]:
    """Build an aggregate per quantile in `shares`, with a rank error of at most about 0.01%."""
    sketch = percentile_approx(value, list(shares.values()), _SKETCH_ACCURACY)
    return [get(sketch, index).alias(name) for index, name in enumerate(shares)]


def approx_quantiles(
    df: DataFrame, value: str, shares: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass."""
    return (
        _select_finite_values(df, value, keys)
        .groupBy(*keys)
        .agg(*sketched_quantiles("_value", shares))
    )


def exact_quantiles(
    df: DataFrame, value: str, shares: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute linearly interpolated quantiles of finite values per group, one column each."""
    values_df = _select_finite_values(df, value, keys).withColumn("_band", expr(_BAND))
    targets_df = _find_target_bands(values_df, list(shares.values()), keys)
    while True:
        buckets = measure(targets_df, mixed=expr("max(if(_low < _high, _rows, 0))"))
        if not buckets.metrics["mixed"]:
            candidates_df = buckets.frame.withColumn("_value", col("_low"))
            break
        candidates_df = join_lookup(values_df, buckets, [*keys, "_band"]).filter(
            "_value BETWEEN _low AND _high"
        )
        if buckets.metrics["mixed"] <= GROUP_ROWS.of(df):
            break
        targets_df = _split_buckets(candidates_df, keys)
    return candidates_df.groupBy(*keys).agg(
        *(_interpolate_quantile(index).alias(name) for index, name in enumerate(shares))
    )


def trim_by_quantiles(
    df: DataFrame,
    value: str,
    lower: float,
    upper: float,
    keys: Sequence[str] = (),
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Keep rows whose value is between the group's `lower` and `upper` quantiles, inclusive."""
    with_bounds_df = with_group_values(
        df, method(df, value, {"_from": lower, "_to": upper}, keys), keys
    )
    return with_bounds_df.filter(col(value).between(col("_from"), col("_to"))).drop(
        "_from", "_to"
    )


def _select_finite_values(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, col(value).cast("double").alias("_value")).filter(
        is_finite("_value")
    )


def _compute_bucket_stats(
    values_df: DataFrame, partition_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    """Compute each bucket's count, min and max, and the row count of its group's prior buckets."""
    buckets_df = values_df.groupBy(*partition_cols, bucket_col).agg(
        expr("count(*) AS _rows"),
        expr("min(_value) AS _low"),
        expr("max(_value) AS _high"),
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*partition_cols).orderBy(bucket_col)
    )
    return buckets_df.withColumn("_before", cumulative_count - col("_rows"))


def _find_target_buckets(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each target's `_rank` and make the rank relative to it."""
    return (
        buckets_df.withColumn("_rank", expr("_rank - _before"))
        .filter("_rank >= 0 AND _rank < _rows")
        .select(
            *keys, "_band", "_target", "_fraction", "_rank", "_rows", "_low", "_high"
        )
    )


def _find_target_bands(
    values_df: DataFrame, shares: Sequence[float], keys: Sequence[str]
) -> DataFrame:
    """Find each target's band. Quantile i has targets 2i (floor rank) and 2i+1 (ceiling rank)."""
    target_quantiles = lit([float(share) for share in shares for _ in range(2)])
    bands_df = (
        _compute_bucket_stats(values_df, keys, "_band")
        .withColumn("_total", F.sum("_rows").over(Window.partitionBy(*keys)))
        .select("*", posexplode(target_quantiles).alias("_target", "_share"))
        .withColumn("_place", expr("_share * (_total - 1)"))
        .selectExpr(
            "*",
            "if(_target % 2 = 0, floor(_place), ceil(_place)) AS _rank",
            "_place - floor(_place) AS _fraction",
        )
    )
    return _find_target_buckets(bands_df, keys)


def _split_buckets(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    partition_cols = [*keys, "_band", "_target", "_fraction", "_rank"]
    sub_buckets_df = _compute_bucket_stats(
        candidates_df.withColumn("_slot", expr(_SLOT)), partition_cols, "_slot"
    )
    return _find_target_buckets(sub_buckets_df, keys)


def _interpolate_quantile(index: int) -> Column:
    def build_value_sql(target: int) -> str:
        # A bucket with a single distinct value can be arbitrarily large and needs no sorting.
        multi_value_filter = f"FILTER (WHERE _target = {target} AND _low < _high)"
        value_at_rank = f"get(sort_array(collect_list(_value) {multi_value_filter}), int(max(_rank) {multi_value_filter}))"
        return f"coalesce({value_at_rank}, max(_low) FILTER (WHERE _target = {target}))"

    lower = build_value_sql(2 * index)
    upper = build_value_sql(2 * index + 1)
    fraction = f"max(_fraction) FILTER (WHERE _target = {2 * index})"
    return expr(f"{lower} + ({upper} - {lower}) * {fraction}")
