"""Group and deduplicate documents by exact match and by connected components."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallyard.limits import GROUP_ROWS
from tallyard.llm.kernels.sets import smallest_reachable
from tallyard.llm.shelves import packed, estimate_row_bytes, unpack_rows
from tallyard.llm.text import has_words
from tallyard.operators.joins import join_ids, join_lookup
from tallyard.runtime import MaterializedFrame, materialize, measure

_PARTNERS_PER_SALT = 64


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null id."""
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return texts.filter(col("doc_id").isNotNull())


def join_on_key(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    join_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup on one key, checking its size before broadcasting and splitting skewed keys."""
    return join_lookup(df, lookup, [join_key], how, join_ids)


def find_exact_duplicates(texts: DataFrame) -> tuple[MaterializedFrame, int]:
    """Return the exact duplicates and the estimated size of all texts in bytes.

    Each duplicate's `doc_id` maps to `original_id`, the smallest id with the same text.
    Texts without words are never treated as duplicates.
    """
    digest = when(has_words("text"), unhex(substring(sha2("text", 256), 1, 32)))
    digests = measure(
        texts.select(
            "doc_id", digest.alias("digest"), estimate_row_bytes().alias("bytes")
        ),
        size=F.sum("bytes"),
    )
    non_blank_df = digests.frame.filter(col("digest").isNotNull())
    originals = (
        non_blank_df.groupBy("digest")
        .agg(F.min("doc_id").alias("original_id"), F.max("doc_id").alias("last_id"))
        .filter(col("original_id") < col("last_id"))
        .drop("last_id")
    )
    duplicates = join_on_key(non_blank_df, originals, "digest").filter(
        "doc_id > original_id"
    )
    id_mapping = duplicates.groupBy("doc_id").agg(
        F.min("original_id").alias("original_id")
    )
    return measure(id_mapping), digests.metrics["size"] or 0


def join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Add the columns of `details` for both ids of each pair, as `high_NAME` and `low_NAME`.

    Detail rows are wide, so ids that appear in many pairs are salted across tasks to limit skew.
    """
    pairs = materialize(pairs)
    endpoints = pairs.select(explode(array("high", "low")).alias("doc_id"))
    num_salts = ceil(count("*") / _PARTNERS_PER_SALT).cast("int").alias("salts")
    salt_counts = measure(endpoints.groupBy("doc_id").agg(num_salts))
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    salted = (
        join_on_key(details, salt_counts, "doc_id")
        .withColumn("salt", all_salts)
        .drop("salts")
    )
    for side in ("high", "low"):
        side_counts = replace(salt_counts, frame=salt_counts.frame.toDF(side, "salts"))
        salt = pmod(xxhash64("high", "low"), col("salts")).cast("int")
        pairs = (
            join_on_key(pairs, side_counts, side)
            .withColumn(f"{side}_salt", salt)
            .drop("salts")
        )
    for side in ("high", "low"):
        column_names = (
            side if name == "doc_id" else f"{side}_{name}" for name in salted.columns
        )
        pairs = pairs.join(salted.toDF(*column_names), [side, f"{side}_salt"])
    return pairs.drop("high_salt", "low_salt")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `doc_id` in a two-column edge list to `component_id`, its smallest reachable id.

    The smallest id of a component has no row. Large-star and small-star steps (Kiveris et al.,
    2014) run until convergence, or until the measured edge count fits in a single task.
    """
    endpoints = [
        greatest(*pairs.columns).alias("high"),
        least(*pairs.columns).alias("low"),
    ]
    edges = pairs.select(*endpoints).filter("high > low")
    previous_stats = None
    while True:
        distinct_edges = measure(
            edges.distinct(), checksum=bit_xor(xxhash64("high", "low"))
        )
        edges = distinct_edges.frame
        if distinct_edges.rows <= GROUP_ROWS.of(pairs):
            edges = edges.groupBy().applyInArrow(
                smallest_reachable, "high bigint, low bigint"
            )
            break
        if (distinct_edges.rows, distinct_edges.metrics) == previous_stats:
            break
        previous_stats = distinct_edges.rows, distinct_edges.metrics
        edges = _small_star(materialize(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def with_components(
    df: DataFrame, duplicates: MaterializedFrame, components: DataFrame
) -> DataFrame:
    """Add `original_id` and `component_id`, defaulting to `doc_id` for unmatched documents."""
    df = join_on_key(df, duplicates, "doc_id", "left")
    df = df.withColumn("original_id", coalesce("original_id", "doc_id"))
    df = join_on_key(
        df, components.toDF("original_id", "component_id"), "original_id", "left"
    )
    return df.withColumn("component_id", coalesce("component_id", "original_id"))


def deduplicate_by_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Deduplicate `documents`, keeping one row with the smallest id in each component.

    `components` has `doc_id` and `component_id` for each row with an id. Null-id rows are kept.
    """
    id_stats = components.groupBy("doc_id").agg(
        count("*").alias("rows"), (F.min("component_id") < col("doc_id")).alias("loses")
    )
    duplicates = measure(
        id_stats.filter("loses OR rows > 1"), repeated=count_if(~col("loses"))
    )
    packed_df = packed(documents)
    deduped_df = join_on_key(
        packed_df, duplicates.frame.select("doc_id"), "doc_id", "left_anti"
    )
    if duplicates.metrics["repeated"]:
        repeated_ids = duplicates.frame.filter("NOT loses").select("doc_id")
        repeated_df = join_on_key(packed_df, repeated_ids, "doc_id", "left_semi")
        deduped_df = deduped_df.unionByName(repeated_df.dropDuplicates(["doc_id"]))
    return unpack_rows(deduped_df.drop("doc_id"), documents)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = join_on_key(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_on_key(
        edges, edges.groupBy("high").agg(F.min("low").alias("smallest")), "high"
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("smallest").alias("low"))
