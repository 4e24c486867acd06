"""Prefix sums within arbitrarily large groups, in a deterministic pseudo-random order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from tallyard.llm.limits import get_shuffle_partitions
from tallyard.operators.joins import join_lookup
from tallyard.runtime import measure

_BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class PrefixSums:
    """`rows` with their exclusive per-group prefix sum in `before`, and each group's `total`."""

    rows: DataFrame
    totals: DataFrame


def document_hash(seed: int) -> Column:
    """Return a seeded, uniformly distributed 64-bit hash of a document's id and text."""
    return xxhash64(lit(seed), col("doc_id").cast("bigint"), "text")


def compute_prefix_sums(df: DataFrame, key: str, amount: Column) -> PrefixSums:
    """Compute exclusive prefix sums of `amount` per `key`, ordered by the hash column `draw`.

    The leading bits of the hash split each group evenly into more buckets than there are
    partitions, so each sort covers only one bucket. Rows with equal hashes are adjacent.
    """
    bucket_bits = (_BUCKETS_PER_PARTITION * get_shuffle_partitions(df) - 1).bit_length()
    df = df.withColumns(
        {"cell": shiftright("draw", 64 - bucket_bits), "amount": amount}
    )

    def sum_preceding(order_by: str, *partition_keys: str) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("amount").over(window) - col("amount")

    bucket_totals = df.groupBy(key, "cell").agg(F.sum("amount").alias("amount"))
    bucket_offsets = measure(
        bucket_totals.select(
            key,
            "cell",
            sum_preceding("cell", key).alias("start"),
            bucket_totals.amount.alias("total"),
        )
    )
    prefix_sum = col("start") + sum_preceding("draw", key, "cell")
    result = join_lookup(df, bucket_offsets, [key, "cell"]).withColumn(
        "before", prefix_sum
    )
    totals = bucket_offsets.frame.groupBy(key).agg(F.sum("total").alias("total"))
    return PrefixSums(result.drop("draw", "cell", "amount", "start", "total"), totals)
