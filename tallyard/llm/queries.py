"""Report queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from tallyard.llm.jaccard import similar_groups
from tallyard.llm.language_id import LanguageFilters
from tallyard.llm.language_model import BloomModel, score_unigram_baseline
from tallyard.llm.licences import scan_licences
from tallyard.llm.mixing import plan_mix, build_ramped_schedule, build_training_order
from tallyard.llm.neighbours import nearest_neighbours
from tallyard.llm.scans import spread
from tallyard.llm.sharding import ShardTree, assign_shards
from tallyard.llm.substrings import remove_repeats
from tallyard.llm.text import null_to_empty, single_spaced
from tallyard.llm.tokenizer import PieceTokenizer
from tallyard.operators.ranking import with_position
from tallyard.runtime import materialize
from tallyard.sources.tables import input_path, read_table

SHARDS = 40
# Size of a stored record, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return read_table(spark, input_path(data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 50-word repeats, removed word count and remaining text's digest."""
    deduplicated = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(single_spaced("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "repeats")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, and its shard if one more shard were added."""
    assigned = assign_shards(read_documents(spark, data_dir), ShardTree.even(SHARDS))
    return assigned.select(
        "doc_id",
        (
            octet_length(null_to_empty("text")).cast("bigint") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        ShardTree.even(SHARDS + 1)
        .locate(assigned.doc_id.cast("bigint"))
        .shard.alias("grown_shard"),
        "region",
        "rack",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's log10 probability and unigram baseline, with 10% held out of training."""
    documents = spread(read_documents(spark, data_dir)).select(
        "doc_id", "text", _is_held_out(0, 10)
    )
    is_training = ~col("held_out")
    scored = score_unigram_baseline(
        BloomModel.fit(documents.filter(is_training)).score(documents), is_training
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, with 25% held out of training."""
    scan = spread(read_documents(spark, data_dir))
    documents = scan.select("doc_id", "text", "lang", _is_held_out(2, 4))
    filters = LanguageFilters.fit(documents.filter(~col("held_out")))
    return filters.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, and its first training step."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "source")
    plan = plan_mix(documents, build_ramped_schedule(documents)).drop("text", "source")
    plan = materialize(plan.withColumn("taken", size("positions") * col("size")))
    steps = with_position(
        build_training_order(plan), ["position", "doc_id"], into="first_step"
    )
    first_epoch = steps.filter(col("epoch") == 0).withColumnRenamed(
        "position", "first_position"
    )
    return first_epoch.unionByName(
        plan.filter(col("taken") == 0), allowMissingColumns=True
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "first_position",
        "first_step",
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's SentencePiece ids and whether they decode back to the original text."""
    encoded = PieceTokenizer.load().encode(spread(read_documents(spark, data_dir)))
    return encoded.select("doc_id", "n_tokens", "round_trip", "ids")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licences, their category and the matched sentence ids."""
    scanned = scan_licences(read_documents(spark, data_dir))
    return scanned.select("doc_id", "licences", "category", "sentence_ids")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each id divisible by 50."""
    vectors = read_table(spark, input_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors.filter(col("vec_id") % 50 == 0), vectors)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return similar_groups(read_documents(spark, data_dir), size=3, similarity=0.9)


def _is_held_out(fold: int, num_folds: int) -> Column:
    checksum = crc32(col("doc_id").cast("string"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")
