"""Scalable row numbering and positional slicing."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tallyard.functions import ColumnOrName
from tallyard.limits import GROUP_ROWS
from tallyard.operators.joins import join_lookup
from tallyard.runtime import create_local_dataframe, measure

# `monotonically_increasing_id` stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    into: str = "position",
    data_type: str = "bigint",
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` should have no ties.

    A window sorts each group in one task, so it is used only when the row count is small.
    Otherwise the rows are range-partitioned, which spreads large groups across tasks.
    """
    if not keys:
        return _with_global_row_number(df, order_by, into).withColumn(
            into, col(into).cast(data_type)
        )
    measured = measure(df)
    if measured.rows <= GROUP_ROWS.of(df):
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return measured.frame.withColumn(into, position.cast(data_type))
    numbered_df = _with_global_row_number(measured.frame, [*keys, *order_by], into)
    offsets_df = numbered_df.groupBy(*keys).agg((F.min(into) - 1).alias("_earlier"))
    position = (col(into) - col("_earlier")).cast(data_type)
    return (
        join_lookup(numbered_df, offsets_df, keys)
        .withColumn(into, position)
        .drop("_earlier")
    )


def _with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], into: str
) -> DataFrame:
    local_row_number = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    partitioned = measure(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({into: local_row_number, "_range": spark_partition_id()}),
        last_range=F.max("_range"),
    )
    if not partitioned.metrics["last_range"]:
        return partitioned.frame.drop("_range")
    # Safe to collect: one row per partition, regardless of table size.
    partition_ids, sizes = zip(
        *sorted(partitioned.frame.groupBy("_range").count().collect()), strict=True
    )
    offsets = zip(partition_ids, accumulate(sizes[:-1], initial=0), strict=True)
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_range int, _earlier bigint"
    )
    return (
        partitioned.frame.join(broadcast(offsets_df), "_range")
        .withColumn(into, col(into) + col("_earlier"))
        .drop("_range", "_earlier")
    )


def first_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows in sort order, for previews, samples and top-k reports."""
    return _top_k_rows(df, order_by, limit, "_position").drop("_position")


def slice_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int,
    skip: int = 0,
    data_type: str = "bigint",
) -> DataFrame:
    """Return `limit` rows after the first `skip` in sort order, with their `position`."""
    sliced_df = _top_k_rows(df, order_by, skip + limit, "position").filter(
        col("position") > skip
    )
    return sliced_df.withColumn("position", col("position").cast(data_type))


def _top_k_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, into: str
) -> DataFrame:
    """Merge each partition's top `k` rows, using a single task only if their count is small."""
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed_df = df.sortWithinPartitions(*order_by).withColumn(into, local_index)
    candidates = measure(indexed_df.filter(col(into) < k).drop(into))
    if candidates.rows > GROUP_ROWS.of(df):
        return _with_global_row_number(candidates.frame, order_by, into).filter(
            col(into) <= k
        )
    top_k_df = candidates.frame.orderBy(*order_by).limit(k)
    return top_k_df.withColumn(into, row_number().over(Window.orderBy(*order_by)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` values per key, using map-side aggregation."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*non_key_cols), struct(*order_by))
    latest_df = (
        df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")
    )
    return latest_df.select(*df.columns)
