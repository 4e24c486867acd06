"""Random samples and splits of exact size that do not depend on row order or partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, shiftright, when

from tallyard.functions.draws import seeded_hash
from tallyard.limits import GROUP_ROWS
from tallyard.operators.ranking import first_rows
from tallyard.runtime import measure

TRAIN, VALIDATION = "train", "validation"

_HASH_BITS = 64
_BITS_PER_PASS = 12
_MAX_SORTED_HASHES = 1000


def uniform_sample(
    df: DataFrame, id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows without replacement, or return all rows if there are fewer."""
    return first_rows(df, [seeded_hash(id_cols, seed), *id_cols], size)


def random_split(
    df: DataFrame, id_cols: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Add `split`, assigning exactly ceil(fraction * n) rows to `VALIDATION`, the rest to `TRAIN`.

    `id_cols` must uniquely identify each row. The rows with the lowest seeded hashes form the
    validation set. The cutoff is found by counting, so the rows are neither sorted nor shuffled.
    """
    hashed = measure(
        df.withColumns(
            {"_draw": seeded_hash(id_cols, seed), "_tie": seeded_hash(id_cols, ~seed)}
        )
    )
    validation_count = math.ceil(Fraction(str(fraction)) * hashed.rows)
    is_validation = lit(False)
    if validation_count:
        cutoff, tiebreaker = _find_nth_smallest(
            hashed.frame.select("_draw", "_tie"), hashed.rows, validation_count
        )
        is_validation = (col("_draw") < cutoff) | (
            (col("_draw") == cutoff) & (col("_tie") <= tiebreaker)
        )
    split = when(is_validation, VALIDATION).otherwise(TRAIN)
    return hashed.frame.withColumn("split", split).drop("_draw", "_tie")


def _find_nth_smallest(hashes_df: DataFrame, candidate_count: int, rank: int) -> Row:
    """Find the hash at `rank`, filtering by leading bits until few enough rows remain to sort."""
    shift = _HASH_BITS
    max_sort_rows = min(_MAX_SORTED_HASHES, GROUP_ROWS.of(hashes_df))
    while candidate_count > max_sort_rows and shift >= _BITS_PER_PASS:
        shift -= _BITS_PER_PASS
        leading_bits = shiftright("_draw", shift)
        for bucket, size in sorted(hashes_df.groupBy(leading_bits).count().collect()):
            if rank <= size:
                hashes_df = hashes_df.filter(leading_bits == bucket)
                candidate_count = size
                break
            rank -= size
    return hashes_df.orderBy("_draw", "_tie").offset(rank - 1).first()
