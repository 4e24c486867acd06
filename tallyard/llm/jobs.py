"""Job entry points that read a table, apply one corpus operator and write the result."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.llm.components import deduplicate_by_component
from tallyard.llm.jaccard import similar_groups, similarity_join
from tallyard.llm.language_id import LanguageFilters
from tallyard.llm.language_model import BloomModel
from tallyard.llm.licences import scan_licences
from tallyard.llm.minhash import MinHash
from tallyard.llm.mixing import plan_mix, build_training_order
from tallyard.llm.neighbours import nearest_neighbours
from tallyard.llm.scans import spread
from tallyard.llm.sharding import ShardTree, write_shards
from tallyard.llm.substrings import remove_repeats
from tallyard.llm.tokenizer import PieceTokenizer
from tallyard.sources.store import write_table
from tallyard.sources.tables import read_table

_MINHASH = MinHash()


def cut_repeats(
    spark: SparkSession, documents: str, output: str, window: int = 50
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and write `documents`."""
    return write_table(
        remove_repeats(read_table(spark, documents), window), f"{output}/documents"
    )


def dedup_exactly(
    spark: SparkSession,
    documents: str,
    output: str,
    size: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Deduplicate by exact Jaccard similarity; write `groups` and `documents` (one per group)."""
    documents_df = read_table(spark, documents)
    return _write_dedup_results(
        documents_df, similar_groups(documents_df, size, similarity), output
    )


def list_similar(
    spark: SparkSession,
    documents: str,
    output: str,
    size: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Write all similar `pairs` of distinct texts, and `groups` with per-document match counts."""
    result = similarity_join(read_table(spark, documents), size, similarity)
    write_table(result.members, f"{output}/groups")
    return write_table(result.pairs, f"{output}/pairs")


def dedup_by_minhash(
    spark: SparkSession,
    documents: str,
    output: str,
    similarity: float = 0.8,
    minhash: MinHash = _MINHASH,
) -> DataFrame:
    """Deduplicate by verified MinHash matches; write `groups` and `documents` (one per group)."""
    documents_df = read_table(spark, documents)
    return _write_dedup_results(
        documents_df, minhash.near_duplicates(documents_df, similarity), output
    )


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    count: int,
    regions: int = 2,
    racks: int = 2,
) -> DataFrame:
    """Write the documents to `shards`, partitioned by region, rack and shard."""
    tree = ShardTree.even(count, regions, racks)
    return write_shards(read_table(spark, documents), tree, f"{output}/shards")


def score_texts(
    spark: SparkSession, training: str, documents: str, output: str, order: int = 2
) -> DataFrame:
    """Fit an n-gram `model` on the training texts, save it and write the document `scores`."""
    BloomModel.fit(spread(read_table(spark, training)), order).save(f"{output}/model")
    return apply_model(spark, f"{output}/model", documents, output)


def apply_model(
    spark: SparkSession, model: str, documents: str, output: str
) -> DataFrame:
    """Score documents with a saved n-gram model, without refitting, and write `scores`."""
    scored = BloomModel.load(spark, model).score(spread(read_table(spark, documents)))
    return write_table(scored.drop("text"), f"{output}/scores")


def identify_languages(
    spark: SparkSession, training: str, documents: str, output: str
) -> DataFrame:
    """Fit `filters` on labelled training texts, save them and write the document `languages`."""
    LanguageFilters.fit(spread(read_table(spark, training))).save(f"{output}/filters")
    return apply_filters(spark, f"{output}/filters", documents, output)


def apply_filters(
    spark: SparkSession, filters: str, documents: str, output: str
) -> DataFrame:
    """Classify documents with saved language filters, without refitting, and write `languages`."""
    predictions = LanguageFilters.load(spark, filters).identify(
        spread(read_table(spark, documents))
    )
    return write_table(predictions.drop("text"), f"{output}/languages")


def mix(
    spark: SparkSession,
    documents: str,
    schedule: str,
    output: str,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Write `readings` in training order, given a schedule table of `source` and `weights`."""
    documents_df = read_table(spark, documents)
    schedule_df = read_table(spark, schedule)
    plan = plan_mix(documents_df, schedule_df, share, max_epochs, seed)
    return write_table(build_training_order(plan), f"{output}/readings")


def encode(
    spark: SparkSession, documents: str, output: str, model: str | None = None
) -> DataFrame:
    """Tokenize the documents and write `tokens`, replacing the text with SentencePiece ids."""
    encoded = PieceTokenizer.load(model).encode(spread(read_table(spark, documents)))
    return write_table(encoded.drop("text"), f"{output}/tokens")


def decode(
    spark: SparkSession, tokens: str, output: str, model: str | None = None
) -> DataFrame:
    """Decode a table of SentencePiece ids to text and write `documents`."""
    decoded = PieceTokenizer.load(model).decode(read_table(spark, tokens))
    return write_table(decoded.drop("ids"), f"{output}/documents")


def list_licences(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Write the `licences` declared in each document."""
    scanned = scan_licences(read_table(spark, documents))
    return write_table(scanned.drop("text"), f"{output}/licences")


def find_neighbours(
    spark: SparkSession,
    queries: str,
    vectors: str,
    output: str,
    count: int = 5,
    confidence: float = 0.97,
) -> DataFrame:
    """Find the nearest vectors to each query and write `neighbours`."""
    tables = read_table(spark, queries), read_table(spark, vectors)
    return write_table(
        nearest_neighbours(*tables, count, confidence), f"{output}/neighbours"
    )


def _write_dedup_results(
    documents: DataFrame, groups: DataFrame, output: str
) -> DataFrame:
    saved_groups = write_table(groups, f"{output}/groups")
    return write_table(
        deduplicate_by_component(documents, saved_groups), f"{output}/documents"
    )
