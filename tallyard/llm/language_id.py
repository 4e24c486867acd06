"""Language identification with bit-sliced Bloom filters of byte n-grams.

One probe of the filters returns a bitmask of all languages that contain an n-gram. Hits are
counted per language over the whole text, expected false positives are subtracted, and the
language with the highest hit rate is predicted.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, when

from tallyard.llm.kernels import language
from tallyard.llm.kernels.words import make_sliced_kernel
from tallyard.llm.limits import FILTER_BYTES
from tallyard.llm.text import null_to_empty
from tallyard.operators.joins import join_lookup
from tallyard.runtime import materialize, measure
from tallyard.sources.store import write_table
from tallyard.sources.tables import read_table

UNDETERMINED = "und"

# Filter bits per n-gram of a language's capacity; this keeps the false positive rate under 4%.
_BITS_PER_NGRAM = 8


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters with one row per language: `lang`, its `total` n-gram count and `bitmap`."""

    table: DataFrame

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, min_share: float = 1e-5, min_ratio: float = 0.25
    ) -> "LanguageFilters":
        """Fit the filters on the full `text` of rows with a non-null `lang`.

        A language keeps an n-gram if its relative frequency is at least `min_share` and at least
        `min_ratio` times that in any other language. The first threshold bounds the filter size
        for any corpus, and the second excludes quotations from other languages.
        """
        input_df = labelled_df.select(
            col("lang").cast("string"), _to_valid_utf8("text").alias("text")
        )
        partial_counts = input_df.filter(col("lang").isNotNull()).mapInArrow(
            language.count_grams, "lang string, gram int, count bigint"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        share = col("count") / col("total")
        selected_ngrams = (
            join_lookup(counts, totals, ["lang"])
            .filter(share >= min_share)
            .withColumn("top_share", F.max(share).over(Window.partitionBy("gram")))
            .filter(share >= min_ratio * col("top_share"))
        )
        num_bits = 1 << ceil(_BITS_PER_NGRAM / min_share - 1).bit_length()
        bitmaps = (
            selected_ngrams.select("lang", "total", "gram")
            .groupBy("lang")
            .applyInArrow(
                lambda ngrams: language.build_bitmap(ngrams, num_bits),
                "lang string, total bigint, bitmap binary",
            )
        )
        return cls(materialize(bitmaps))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageFilters":
        """Load filters written by `save`."""
        return cls(read_table(spark, path))

    def save(self, path: str) -> None:
        """Write the filters as a single table."""
        write_table(self.table, path)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, the fraction of the text's n-grams found in that language.

        Uses the full `text` and no other column. Returns `und` with score 0 if the text is null
        or has no letters, or if the model has no languages. Ties are broken by most training
        text, then by ascending language name.
        """
        filters = measure(self.table)
        if not filters.rows:
            return documents.withColumns(
                {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
            )
        if filters.size > FILTER_BYTES.of(documents):
            raise ValueError(
                f"the filters of {filters.rows} languages exceed {FILTER_BYTES.key}"
            )
        rows = sorted(filters.frame.collect(), key=lambda row: (-row.total, row.lang))
        broadcast_filters = documents.sparkSession.sparkContext.broadcast(
            language.SlicedFilters.build(
                tuple(r.lang for r in rows), [r.bitmap for r in rows]
            )
        )
        classify = make_sliced_kernel(
            lambda texts: broadcast_filters.value.classify(texts)
        )
        prediction = arrow_udf(classify, "lang string, score double")(
            _to_valid_utf8("text")
        )
        has_letter = null_to_empty("text").rlike(r"\p{L}")
        return documents.withColumns(
            {
                "lang_pred": when(has_letter, prediction["lang"]).otherwise(
                    UNDETERMINED
                ),
                "score": when(has_letter, prediction["score"]).otherwise(0.0),
            }
        )


def _to_valid_utf8(text_col: str) -> Column:
    return make_valid_utf8(null_to_empty(text_col))
