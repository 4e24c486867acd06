"""Size thresholds at which operators switch from a simple plan to a fully distributed one.

Thresholds never affect results. Each is a session setting, so it can be tuned per cluster.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return this setting's value in the SparkSession of `df`."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = IntSetting("spark.tallyard.broadcastBytes", 32 << 20)

# Maximum rows per group that a single task sorts or holds in memory. Also the rows per task for
# high-cardinality aggregations.
GROUP_ROWS = IntSetting("spark.tallyard.groupRows", 200_000)

# Maximum number of category levels to inline in an expression instead of using a join.
INLINE_LEVELS = IntSetting("spark.tallyard.inlineLevels", 128)

# Number of time series steps processed per block.
BLOCK_STEPS = IntSetting("spark.tallyard.blockSteps", 4096)

# Maximum Hessian entries, across all groups, that a linear fit aggregates densely and collects.
HESSIAN_CELLS = IntSetting("spark.tallyard.hessianCells", 1_000_000)
