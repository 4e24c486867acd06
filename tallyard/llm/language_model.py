"""Text scoring with an n-gram model stored in a log-frequency Bloom filter.

The filter has one slice per hash bucket, each built by the task that sums that bucket's counts.
It stores every training n-gram and scales with the corpus, so its error rate stays constant.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit, log10, when

from tallyard.llm.kernels import ngrams
from tallyard.llm.kernels.arrays import lengths_to_offsets
from tallyard.llm.kernels.words import make_sliced_kernel
from tallyard.llm.limits import FILTER_BYTES, get_shuffle_partitions
from tallyard.llm.shelves import (
    Shelves,
    packed,
    estimate_total_bytes,
    unpack_rows,
    build_result_schema,
)
from tallyard.llm.text import null_to_empty
from tallyard.runtime import materialize, measure
from tallyard.sources.store import write_table
from tallyard.sources.tables import read_table

_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class BloomModel:
    """An n-gram language model stored as a table of Bloom filter slices.

    The columns are `bucket`, `buckets`, `order`, `mass`, `types` and `bits`.
    """

    slices: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 2,
        bits_per_event: int = 10,
        text_per_slice: int = 4 << 20,
    ) -> "BloomModel":
        """Fit on all n-grams up to `order` in the full `text`, with ASCII letters lower-cased.

        A text's tokens are its words plus an end marker; null is treated as empty. The false
        positive rate is about 1 in 50 at 10 bits per event, and 1 in 250 at 16 bits.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        buckets = estimate_total_bytes(documents) // text_per_slice + 1
        num_partitions = max(
            min(buckets, get_shuffle_partitions(documents)), buckets // _SLICES_PER_TASK
        )
        counts = documents.select(null_to_empty("text").alias("text")).mapInArrow(
            ngrams.Ngrams(order, buckets).count,
            "shelf int, bucket int, keys array<int>, counts array<int>",
        )
        by_bucket = counts.repartitionById(num_partitions, "bucket").groupBy("bucket")
        slices = by_bucket.applyInArrow(
            lambda received: ngrams.build_filter_slice(received, bits_per_event),
            "bucket int, mass double, types bigint, bits binary",
        )
        metadata_cols = {"buckets": lit(buckets), "order": lit(order)}
        return cls(materialize(slices.withColumns(metadata_cols)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomModel":
        """Load a model written by `save`."""
        return cls(read_table(spark, path))

    def save(self, path: str) -> None:
        """Write the model as a single table."""
        write_table(self.slices, path)

    def score(
        self, documents: DataFrame, trust: float = 0.7, patience: float = 100
    ) -> DataFrame:
        """Add `score`, the log10 probability of each full text; null is scored as empty.

        Each order is interpolated with the next lower one. `trust` is the maximum interpolation
        weight, and `patience` is the history count at which half of it is reached. Counts are
        quantised, so probabilities sum to only approximately one. A model with no training text
        scores every text 0.

        The filter is broadcast if its measured size is within `FILTER_BYTES`. Otherwise the
        probes are shuffled to the filter slices, which gives the same scores.
        """
        if not 0 <= trust < 1 or patience <= 0:
            raise ValueError("trust must lie in [0, 1), and patience must be positive")
        order, buckets, mass, vocab_size, size_bytes = self.slices.agg(
            F.max("order"),
            F.max("buckets"),
            F.sum("mass"),
            F.sum("types"),
            F.sum(length("bits")),
        ).first()
        ngram_spec = ngrams.Ngrams(order or 1, buckets or 1)
        scorer = ngrams.Scorer(
            ngram_spec, round(mass or 0), vocab_size or 0, trust, patience
        )
        if (size_bytes or 0) > FILTER_BYTES.of(documents):
            return self._score_by_shuffle(documents, scorer)
        broadcast_filter = documents.sparkSession.sparkContext.broadcast(
            self._assemble(ngram_spec.buckets)
        )
        kernel = make_sliced_kernel(
            lambda texts: scorer.score(texts, broadcast_filter.value.levels)
        )
        return documents.withColumn(
            "score", arrow_udf(kernel, "double")(null_to_empty("text"))
        )

    def _assemble(self, buckets: int) -> ngrams.BloomFilter:
        """Collect slices a partition at a time, so the driver holds only one copy of the filter."""
        sizes = np.zeros(buckets, np.int64)
        for bucket, size_bytes in self.slices.select(
            "bucket", length("bits")
        ).collect():
            sizes[bucket] = size_bytes // 8
        bloom = ngrams.BloomFilter(
            np.empty(sizes.sum(), np.uint64), lengths_to_offsets(sizes)
        )
        for bucket, bits in self.slices.select("bucket", "bits").toLocalIterator(True):
            bloom.words[slice(*bloom.starts[bucket : bucket + 2])] = np.frombuffer(
                bits, np.uint64
            )
        return bloom

    def _score_by_shuffle(
        self, documents: DataFrame, scorer: ngrams.Scorer
    ) -> DataFrame:
        chunks = Shelves.of(packed(documents), estimate_total_bytes(documents))
        probes = chunks.send(scorer.ask, "keys array<int>")
        probes_and_slices = probes.unionByName(
            self.slices.select("bucket", "bits"), allowMissingColumns=True
        )
        levels = chunks.answer(
            probes_and_slices, ngrams.probe_slice, "levels array<tinyint>"
        )
        scored = chunks.receive(
            levels, scorer.score_shelf, build_result_schema(chunks, "score double")
        )
        return unpack_rows(scored, documents)


def score_unigram_baseline(documents: DataFrame, is_train: Column) -> DataFrame:
    """Score every text with exact unigram counts from the rows where `is_train` is true.

    This is the baseline for `BloomModel` and uses the same tokens. Returns every row without its
    text, adding `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (N) and
    `base_score`, the sum of log10((c + 0.1) / (N + 0.1 (V + 1))) for V distinct training tokens.
    """
    flagged = packed(documents, trains=coalesce(is_train, lit(False)))
    chunks = Shelves.of(flagged, estimate_total_bytes(documents))
    count_tokens = partial(ngrams.count_tokens, buckets=chunks.count)
    counts = chunks.send(count_tokens, "keys array<bigint>, counts array<int>")
    totals = chunks.answer(counts, ngrams.total_counts, "counts array<bigint>")
    result_fields = "n_tokens bigint, n_known bigint, log_counts double, types double"
    doc_stats = measure(
        chunks.receive(
            totals,
            ngrams.sum_log_counts,
            build_result_schema(chunks, result_fields, "trains"),
        ),
        tokens=F.sum(when(col("trains"), col("n_tokens"))),
        types=F.sum(when(col("trains"), col("types"))),
    )
    train_tokens = doc_stats.metrics["tokens"] or 0
    vocab_size = round(doc_stats.metrics["types"] or 0)
    log_total = log10(lit(train_tokens + ngrams.PSEUDO_COUNT * (vocab_size + 1)))
    scored = doc_stats.frame.select(
        "row",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
    )
    return unpack_rows(scored, documents.drop("text"))
