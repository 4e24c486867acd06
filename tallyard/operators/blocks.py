"""Regular series packed into one row per block, the unit of work for NumPy kernels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    least,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tallyard.operators.series import (
    SeriesLayout,
    block_size,
    build_overlapping_blocks,
    training_steps,
)
from tallyard.runtime import materialize


@dataclass(frozen=True)
class SeriesBlocks:
    """One row per series and run of `size` steps.

    Besides the keys and `length`, a row has its `_block` number, the series' `_first_tick`, and
    arrays for the value and the `carried` columns. The first `_lead` entries of each array,
    `reach` of them in all blocks but the first, repeat the end of the block before.
    """

    frame: DataFrame
    layout: SeriesLayout
    reach: int
    size: int
    carried: tuple[str, ...]

    def materialized(self) -> "SeriesBlocks":
        """The same blocks, computed once for several readers."""
        return replace(self, frame=materialize(self.frame))

    def start(self) -> Column:
        """The position in its series of the first entry of a row's arrays."""
        return expr(f"_block * {self.size} - _lead")

    def last_block(self, length: str = "length") -> Column:
        """The number of the last block of a series of that length."""
        return expr(f"({length} - 1) div {self.size}")

    def time_of(self, index: Column) -> Column:
        """The time column for the array entry at `index`."""
        return self.layout.time_at(col("_first_tick") + self.start() + index)

    def training_part(self, share: float) -> "SeriesBlocks":
        """The blocks of the leading `share` of each series."""
        kept = least(col("length") - self.start(), F.size(self.layout.value)).cast(
            "int"
        )
        arrays = {
            name: F.slice(name, 1, kept) for name in (self.layout.value, *self.carried)
        }
        shortened = self.frame.withColumn("length", training_steps(share))
        return replace(
            self,
            frame=shortened.where(f"_block * {self.size} < length").withColumns(arrays),
        )

    def values(self) -> DataFrame:
        """One row per step, with the keys and the value."""
        name = self.layout.value
        own = F.slice(name, col("_lead") + 1, self.size)
        return self.frame.select(*self.layout.keys, explode(own).alias(name))

    def require_reach(self, steps: int) -> None:
        """Fail unless the blocks overlap by at least `steps`."""
        if steps > self.reach:
            raise ValueError(
                f"the blocks look back {self.reach} steps, but {steps} are needed"
            )


def pack_series(
    series: DataFrame, layout: SeriesLayout, reach: int, carry: Sequence[str] = ()
) -> SeriesBlocks:
    """Pack a regular series into blocks that each see the `reach` steps before them."""
    arrays = [layout.value, *carry]
    frame = (
        build_overlapping_blocks(series, reach)
        .groupBy(*layout.keys, "_block", "length")
        .agg(
            sort_array(collect_list(struct("position", *arrays))).alias("_steps"),
            F.min(layout.time).alias(layout.time),
        )
        .select(
            *layout.keys,
            "_block",
            "length",
            (layout.tick() - expr("_steps[0].position")).alias("_first_tick"),
            expr(f"if(_block = 0, 0, {reach}) AS _lead"),
            *(col("_steps")[name].alias(name) for name in arrays),
        )
    )
    return SeriesBlocks(frame, layout, reach, block_size(series, reach), tuple(carry))


def array_udf(kernel: Callable, returns: str) -> Callable[..., Column]:
    """An Arrow function that calls `kernel` once per packed row, with arrays as NumPy arrays."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(
            *(column.to_numpy(zero_copy_only=False) for column in columns), strict=True
        )
        return pa.array([kernel(*row) for row in rows], arrow_type)

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, spark_type)
