"""Tests for nearest-neighbour search against a brute-force reference."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import queries
from tallyard.llm.kernels import kdtree
from tallyard.llm.neighbours import nearest_neighbours
from tests.llm import corpus
from tests.support import assert_rows_equal, frame, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, ids, vectors):
    """Return recall@5, asserting that the returned scores and ranks are exact."""
    unit_vectors = dict(
        zip(ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), strict=True)
    )
    matrix = np.array(list(unit_vectors.values()))
    hits = []
    for query_id in {row[0] for row in results}:
        _, ranks, neighbour_ids, scores = zip(
            *sorted(r for r in results if r[0] == query_id), strict=True
        )
        assert (
            ranks == (1, 2, 3, 4, 5)
            and query_id not in neighbour_ids
            and len(set(neighbour_ids)) == 5
        )
        assert sorted(scores)[::-1] == pytest.approx(
            [unit_vectors[query_id] @ unit_vectors[n] for n in neighbour_ids]
        )
        hits += [
            score >= np.sort(matrix @ unit_vectors[query_id])[-6] - 1e-12
            for score in scores
        ]
    return np.mean(hits)


@pytest.mark.parametrize("block_values", [1 << 20, 3000])
def test_recall_on_random_vectors(spark, block_values):
    embeddings = (
        np.random.default_rng(0).standard_normal((3000, 32))
        * np.arange(1, 3001)[:, None]
    )
    vectors_df = frame(spark, VECTORS_SCHEMA, enumerate(embeddings.tolist()))
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id < 400"), vectors_df, block_values=block_values
    )
    rows = collect_sorted_rows(result_df)
    assert len(rows) == 2000 and compute_recall(rows, range(3000), embeddings) >= 0.95


def test_early_stopping_prunes_most_clustered_vectors():
    rng = np.random.default_rng(1)
    embeddings = np.repeat(rng.standard_normal((200, 32)), 10, 0) + rng.normal(
        0, 0.1, (2000, 32)
    )
    vec_ids = np.r_[0:2000, 0:2000:20]
    is_query = np.arange(2100) >= 2000
    block = {
        "vec_id": vec_ids,
        "embedding": embeddings[vec_ids].tolist(),
        "is_query": is_query,
    }
    searcher = kdtree.BlockSearch(5, 12, kdtree.chi_square_quantile(0.97, 12), 0)
    original_offer = kdtree._TopK.offer
    with patch.object(
        kdtree._TopK, "offer", autospec=True, side_effect=original_offer
    ) as offer_spy:
        result = searcher.search(pa.table(block))
    assert (
        result["query_id"].to_numpy() // 10 == result["vec_id"].to_numpy() // 10
    ).all()
    assert sum(len(call.args[1]) for call in offer_spy.call_args_list) < 100 * 2000 / 50


@pytest.mark.parametrize(
    ("share", "freedom", "value"), [(0.95, 1, 3.8415), (0.99, 12, 26.217)]
)
def test_chi_square_quantiles(share, freedom, value):
    assert kdtree.chi_square_quantile(share, freedom) == pytest.approx(value, abs=1e-3)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = frame(
        spark, VECTORS_SCHEMA, [(n, [0.3, -0.7, 0.1]) for n in range(900)]
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 2"), vectors_df, block_values=1000
    )
    assert_rows_equal(
        result_df, [(2, rank, n, 1.0) for rank, n in enumerate([0, 1, 3, 4, 5], 1)]
    )


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = (
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    )
    rows = [(0, [1.0, 0.0]), (1, [-1e300, 0.0]), (2, [3e-300, 4e-300]), (3, [1.0])]
    vectors_df = frame(
        spark,
        VECTORS_SCHEMA,
        [*rows, *rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    vectors_df = corpus.with_conflicting_columns(
        vectors_df, "score", "rank", "is_query"
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df
    )
    assert_rows_equal(result_df, [(0, 1, 2, 0.6), (0, 2, 1, -1.0)])
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    assert nearest_neighbours(vectors_df, empty_df).collect() == []
    assert nearest_neighbours(empty_df, vectors_df).collect() == []


def test_recall_on_sample_embeddings(spark, data_dir, corpus_duck):
    non_null_sql = "SELECT vec_id, embedding FROM embeddings WHERE embedding NOTNULL"
    ids, embeddings = zip(*corpus_duck.sql(non_null_sql).fetchall(), strict=True)
    actual = collect_sorted_rows(queries.embedding_neighbours(spark, data_dir))
    assert {row[0] for row in actual} == {vec_id for vec_id in ids if vec_id % 50 == 0}
    assert compute_recall(actual, ids, np.array(embeddings)) >= 0.9
