"""MinHash signatures and near-duplicate detection using locality-sensitive hashing (LSH)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    explode,
    lit,
    sequence,
    size,
    substring,
    xxhash64,
)

from tallyard.functions import ColumnOrName
from tallyard.llm.components import (
    join_on_key,
    connected_components,
    find_exact_duplicates,
    select_texts_with_id,
    join_pair_details,
    with_components,
)
from tallyard.llm.jaccard import similar_groups
from tallyard.llm.kernels.minhash import Permutations
from tallyard.llm.kernels.words import make_sliced_kernel
from tallyard.llm.text import has_words, null_to_empty
from tallyard.runtime import MaterializedFrame, materialize, measure

_VALUE_BYTES = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of `bands * band_rows` values over lower-cased word shingles.

    Two texts of Jaccard similarity s share a band with probability 1 - (1 - s^band_rows)^bands.
    With the defaults, this is 0.9996 at s = 0.8 and 0.05 at s = 0.3.
    """

    shingle_size: int = 5
    bands: int = 20
    band_rows: int = 5
    seed: int = 0

    @property
    def _permutations(self) -> Permutations:
        return Permutations(self.bands * self.band_rows, self.shingle_size, self.seed)

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the binary signature of the full text, regardless of its length.

        A text with fewer than `shingle_size` words is treated as a single shingle. Null, empty
        and whitespace-only texts share the same signature, with all bits set.
        """
        return arrow_udf(make_sliced_kernel(self._permutations.signatures), "binary")(
            null_to_empty(text)
        )

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate Jaccard similarity as the fraction of matching values in two signatures."""
        num_permutations = self._permutations.count
        offsets = sequence(
            lit(1), lit(num_permutations * _VALUE_BYTES), lit(_VALUE_BYTES)
        )

        def matches_at(offset: Column) -> Column:
            return substring(left, offset, _VALUE_BYTES) == substring(
                right, offset, _VALUE_BYTES
            )

        return size(F.filter(offsets, matches_at)) / num_permutations

    def near_duplicates(
        self, documents: DataFrame, threshold: float = 0.8, crowd: int = 6
    ) -> DataFrame:
        """Group documents that share a band and whose exact Jaccard similarity meets `threshold`.

        Exact duplicates are excluded from candidate generation. An LSH bucket with more than
        `crowd` texts is not expanded into pairs; those texts use the exact similarity join
        instead, which needs no candidate pairs.

        Returns `doc_id`, `component_id` (the smallest id in the connected component) and
        `original_id` (the smallest id with identical text) for each row with a non-null id,
        including duplicate rows. Null texts and texts without words never match. Other columns
        are ignored.
        """
        texts = select_texts_with_id(documents)
        exact_duplicates, _ = find_exact_duplicates(texts)
        bucket_members = materialize(self._shared_bands(texts, exact_duplicates))
        candidate_ids = bucket_members.groupBy("doc_id").agg(
            (F.max("count") > crowd).alias("in_crowd")
        )
        candidates = measure(
            join_on_key(texts, candidate_ids, "doc_id"), crowded=count_if("in_crowd")
        )

        small_buckets = bucket_members.filter(col("count") <= crowd).select(
            "band", "doc_id"
        )
        collisions = (
            small_buckets.toDF("band", "high")
            .join(small_buckets.toDF("band", "low"), "band")
            .filter("high > low")
        )
        pairs = join_pair_details(
            collisions.drop("band").distinct(), candidates.frame.drop("in_crowd")
        )
        jaccard = arrow_udf(make_sliced_kernel(self._permutations.jaccard), "double")
        edges = pairs.filter(jaccard("high_text", "low_text") >= threshold).select(
            "high", "low"
        )
        if candidates.metrics["crowded"]:
            fallback_groups = similar_groups(
                candidates.frame.filter("in_crowd"), self.shingle_size, threshold
            )
            edges = edges.union(fallback_groups.select("doc_id", "component_id"))
        grouped = with_components(
            texts.drop("text"), exact_duplicates, connected_components(edges)
        )
        return grouped.select("doc_id", "component_id", "original_id")

    def _shared_bands(
        self, texts: DataFrame, exact_duplicates: MaterializedFrame
    ) -> DataFrame:
        """Return `band`, `doc_id` and bucket size (`count`) for buckets with multiple texts."""
        band_bytes = self.band_rows * _VALUE_BYTES
        signatures = texts.filter(has_words("text")).select(
            "doc_id", self.fingerprint("text").alias("signature")
        )
        band_hashes = (
            xxhash64(
                lit(band), substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.bands)
        )
        hashed = materialize(
            signatures.select("doc_id", array(*band_hashes).alias("bands"))
        )
        deduplicated = join_on_key(hashed, exact_duplicates, "doc_id", "left_anti")
        bands = deduplicated.select(explode("bands").alias("band"), "doc_id")
        return join_on_key(
            bands, bands.groupBy("band").count().filter("count > 1"), "band"
        )
