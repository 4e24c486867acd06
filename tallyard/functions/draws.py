"""Deterministic random numbers derived from row keys, stable across partitioning and retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64


def seeded_hash(key_columns: Sequence[str], seed: int) -> Column:
    """Hash `key_columns` and `seed` to a uniformly distributed 64-bit integer."""
    # Spark's hash skips nulls, so null flags are needed to distinguish (null, 1) from (1, null).
    return xxhash64(lit(seed), *key_columns, *(isnull(name) for name in key_columns))
