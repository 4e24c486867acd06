"""Repartitioning for corpus scans that produce too few tasks to use all cores."""

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it would leave at least half of them idle.

    This happens with only a few megabytes per core, or with a few unsplittable files such as
    gzipped JSON. Other scans are returned unchanged, so a large corpus incurs no extra shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
