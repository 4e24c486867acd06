"""Pipeline that turns raw documents into token ids in training order.

    spark-submit --conf spark.checkpoint.dir=FOLDER corpus_pipeline.py DATA_DIR OUTPUT [FIRST_STAGE]

Each stage reads the previous stage's output and writes its result as Parquet.
All stages except the last preserve their input columns.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyard.llm.components import deduplicate_by_component
from tallyard.llm.jaccard import similar_groups
from tallyard.llm.language_id import LanguageFilters
from tallyard.llm.mixing import (
    plan_mix,
    build_ramped_schedule,
    build_training_order,
    with_steps,
)
from tallyard.llm.queries import read_documents
from tallyard.llm.scans import spread
from tallyard.llm.shelves import packed, unpack_rows
from tallyard.llm.substrings import remove_repeats
from tallyard.llm.tokenizer import PieceTokenizer
from tallyard.runtime import make_scratch_path
from tallyard.session import get_session
from tallyard.sources.store import write_table
from tallyard.sources.tables import read_table

# Minimum fraction of a text's n-grams that must match a language for the text to be kept.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in `lang`."""
    docs = spread(docs)
    scored_df = LanguageFilters.fit(docs).identify(packed(docs))
    accepted_df = scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return unpack_rows(accepted_df.select("row", "text"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return deduplicate_by_component(docs, similar_groups(docs, size=5, similarity=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur under a smaller id; drop emptied documents."""
    deduped_df = remove_repeats(packed(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("row.n_chars"))
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return unpack_rows(deduped_df.select("row", "text"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them for training."""
    packed_df = packed(docs, source=col("source"))
    ordered_df = build_training_order(plan_mix(packed_df, build_ramped_schedule(docs)))
    return unpack_rows(ordered_df.select("row", "text"), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its validated SentencePiece ids, and add its training `step`."""
    return PieceTokenizer.load().encode(with_steps(docs)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    first_stage: str = STAGES[0][0],
) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir` and return the last stage's output.

    Each stage writes under `output_dir`, by default a new directory in `spark.checkpoint.dir`.
    To resume an interrupted run, set `first_stage`; it reads the previous stage's saved output.
    """
    stage_names = [name for name, _ in STAGES]
    if first_stage not in stage_names:
        raise ValueError(f"the first stage must be one of {', '.join(stage_names)}")
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    if start_index := stage_names.index(first_stage):
        docs = read_table(spark, f"{output_dir}/{stage_names[start_index - 1]}")
    else:
        docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[start_index:]:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    run(get_session("corpus pipeline"), *sys.argv[1:])
