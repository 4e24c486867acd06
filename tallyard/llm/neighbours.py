"""Approximate cosine nearest neighbour search using random projections (SRS, Sun et al.).

Unit vectors are projected onto a few Gaussian directions and indexed in a kd-tree. Each query
visits candidates in order of projected distance and verifies them against the original vectors,
stopping early once a chi-square test indicates that no closer neighbour remains. No training is
required, and every row is indexed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallyard.llm.kernels.kdtree import BlockSearch, chi_square_quantile

# Query blocks are larger than index blocks by this factor, as each is sent to every index block.
_QUERY_BLOCK_FACTOR = 4


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 5,
    confidence: float = 0.97,
    num_projections: int = 12,
    block_values: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Find the `count` nearest `vectors` for each query. Both inputs need `vec_id` and `embedding`.

    Each true neighbour is found with a probability of at least `confidence`. Vectors are hash
    partitioned into blocks of about `block_values` elements, regardless of how they cluster, and
    each task searches one index block for one query block.

    Returns `query_id`, a one-based `rank`, `vec_id` and `score` (double-precision cosine
    similarity). Ties are broken by the smaller id. A query never matches its own id or vectors of
    a different length, and returns all candidates if there are fewer than `count`. Rows with a
    null id are ignored, as are vectors that are null, empty, all zeros or contain a null or
    non-finite value. Each id is assumed to identify one vector, and duplicate rows count once.
    """
    if count < 1 or not 0 < confidence < 1:
        raise ValueError(
            "count must be positive, and confidence must lie between 0 and 1"
        )
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_query_blocks = _count_blocks(queries, block_values * _QUERY_BLOCK_FACTOR)
    num_index_blocks = _count_blocks(vectors, block_values)

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), num_blocks)

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def assign_blocks(
        df: DataFrame, is_query: bool, query_block: Column, index_block: Column
    ) -> DataFrame:
        group_keys = {
            "query_block": query_block,
            "index_block": index_block,
            "length": size("embedding"),
        }
        return df.withColumns({"is_query": lit(is_query), **group_keys})

    blocks = assign_blocks(
        queries, True, hash_to_block(num_query_blocks), explode_blocks(num_index_blocks)
    ).union(
        assign_blocks(
            vectors,
            False,
            explode_blocks(num_query_blocks),
            hash_to_block(num_index_blocks),
        )
    )
    searcher = BlockSearch(
        count, num_projections, chi_square_quantile(confidence, num_projections), seed
    )
    candidates = blocks.groupBy("query_block", "index_block", "length").applyInArrow(
        lambda block: searcher.search(block),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= count)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    vectors = df.select(col("vec_id").cast("bigint"), "embedding")
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _count_blocks(df: DataFrame, block_values: int) -> int:
    return (df.agg(F.sum(size("embedding"))).first()[0] or 0) // block_values + 1
