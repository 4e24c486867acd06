"""Test the Jaccard join and connected components against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import chain
from unittest.mock import patch

import pytest

from tallyard.limits import GROUP_ROWS
from tallyard.llm import jaccard, queries, sql
from tallyard.llm.components import connected_components, deduplicate_by_component
from tallyard.llm.jaccard import choose_size_boundary, similar_groups, similarity_join
from tests.llm import corpus
from tests.llm.corpus import (
    replace_random_words,
    make_text_rows,
    generate_words,
    make_texts_df,
)
from tests.support import assert_matches_sql, assert_rows_equal, frame

pytestmark = pytest.mark.usefixtures("small_shelves")


def assert_matches_brute_force(documents_df, rows, size, similarity, boundary=None):
    result_df = similar_groups(documents_df, size, similarity, boundary).drop(
        "original_id"
    )
    assert_rows_equal(
        result_df, corpus.compute_jaccard_components(rows, size, similarity)
    )


def make_near_duplicate_rows():
    """Build near-duplicate clusters of varying text length using small, often shared edits."""
    rng, texts = random.Random(3), []
    for length in (1, 2, 4, 9, 14, 20, 27, 33, 45, 80):
        cluster = [generate_words(length, length)]
        for _ in range(24):
            words = list(rng.choice(cluster))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "abc", k=rng.randint(0, 2)
            )
            cluster.append(words)
        texts += cluster
    rng.shuffle(texts)
    return make_text_rows(*texts)


@pytest.mark.parametrize(
    ("size", "similarity", "boundary"),
    [
        (3, 0.9, None),
        (2, 0.7, 1),
        (2, 0.7, 25),
        (2, 0.7, 10**9),
        (1, 0.55, 5),
        (3, 1.0, None),
    ],
)
def test_finds_all_groups_for_any_size_boundary(spark, size, similarity, boundary):
    rows = make_near_duplicate_rows()
    assert_matches_brute_force(
        make_texts_df(spark, rows), rows, size, similarity, boundary
    )


@pytest.mark.parametrize(
    ("size", "similarity", "boundary"), [(3, 0.8, None), (2, 0.5, 10**9), (1, 0.25, 3)]
)
def test_similarity_join_returns_all_edges_between_distinct_texts(
    spark, size, similarity, boundary
):
    rows = [
        *corpus.make_edge_case_rows(),
        *((doc_id + 20, text) for doc_id, text in make_near_duplicate_rows()),
    ]
    rows += rows[-40:]
    edges = corpus.compute_jaccard_edges(rows, size, similarity)
    texts = {doc_id: text for doc_id, text in rows if doc_id is not None}
    original_ids = {
        texts[doc_id]: doc_id for doc_id in sorted(texts, reverse=True)
    }.values()
    documents_df = corpus.with_conflicting_columns(
        make_texts_df(spark, rows), "similarity", "n_links"
    )
    result = similarity_join(documents_df, size, similarity, boundary)

    expected_pairs = [
        (*ids, score) for ids, score in edges.items() if set(ids).issubset(original_ids)
    ]
    assert_rows_equal(result.pairs, expected_pairs)
    degrees = Counter(chain(*edges))
    components = corpus.compute_jaccard_components(rows, size, similarity)
    assert_rows_equal(
        result.members.drop("original_id"),
        [(*row, degrees[row[0]]) for row in components],
    )


def test_handles_edge_cases_threshold_ties_and_case_folding(spark, both_plans):
    words = [f"w{n}" for n in range(12)]
    extra_texts = (
        words,
        words[:-1],
        words[:-3],
        "A b",
        "a\tB",
        "É b",
        "é b",
        "",
        " ",
        "la " * 9,
        "la " * 3,
    )
    rows = [
        *corpus.make_edge_case_rows(),
        *((doc_id + 20, text) for doc_id, text in make_text_rows(*extra_texts)),
    ]
    documents_df = corpus.with_conflicting_columns(
        make_texts_df(spark, rows), "size", "component_id"
    )
    assert_matches_brute_force(documents_df, rows, 3, 0.9)


def test_empty_table(spark):
    assert similar_groups(make_texts_df(spark, [])).collect() == []
    result = similarity_join(make_texts_df(spark, []))
    assert result.pairs.collect() == result.members.collect() == []


def test_single_shared_shingle_connects_small_sets_at_low_threshold(spark):
    rows = make_text_rows(
        *(f"hub spoke{n}" for n in range(30)), "x", "x y", "y z", "z p q"
    )
    assert_matches_brute_force(make_texts_df(spark, rows), rows, 1, 0.3)


def test_near_duplicates_and_shared_passage_yield_few_candidate_pairs(spark):
    base = generate_words("base", 150)
    passage = generate_words("passage", 100)
    texts = [replace_random_words(base, n, 1 + n % 2) for n in range(300)] + [
        base
    ] * 100
    rows = make_text_rows(
        *texts, *(passage + generate_words(n, 20) for n in range(200))
    )
    with patch.object(jaccard, "_verify", wraps=jaccard._verify) as verify_spy:
        assert_matches_brute_force(make_texts_df(spark, rows), rows, 3, 0.9)
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 2 * len(
        rows
    )


def test_size_boundary_increases_with_posting_list_cost(spark):
    def get_boundary(list_length):
        rows = [
            (size, size, list_length)
            for size in (20, 200, 2000)
            for _ in range(size // 5)
        ]
        return choose_size_boundary(
            frame(spark, "doc_id int, size int, comparisons double", rows)
        )

    assert get_boundary(1.0) == 20
    assert get_boundary(100.0) == 2000
    assert get_boundary(1e6) > 2000


def test_finds_components_of_path_and_star_graphs_above_single_task_limit(
    spark, set_conf
):
    set_conf({GROUP_ROWS.key: "3"})
    ids = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(ids[:40], ids[1:41], strict=True),
        *((ids[50], n) for n in ids[50:]),
    ] * 2
    expected = [
        pair
        for pair in corpus.find_connected_components(ids, edges).items()
        if pair[0] != pair[1]
    ]
    assert_rows_equal(
        connected_components(frame(spark, "a bigint, b bigint", edges)), expected
    )


def test_deduplicate_keeps_one_row_per_component(spark):
    rows = [(1, "same"), (1, "same"), (2, "Same"), (3, None), (4, None), (None, "same")]
    documents_df = corpus.with_conflicting_columns(make_texts_df(spark, rows), "loses")
    deduplicated_df = deduplicate_by_component(
        documents_df, similar_groups(documents_df)
    )
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_sample_corpus_components_match_sql(spark, data_dir, corpus_duck):
    report_df = queries.jaccard_components(spark, data_dir)
    assert_matches_sql(report_df, corpus_duck, sql.SHINGLE_COMPONENTS)
