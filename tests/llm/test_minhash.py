"""Tests for MinHash fingerprints and near-duplicate detection against exact Jaccard similarity."""

import pytest
from pyspark.sql.functions import lit

from tallyard.llm.minhash import MinHash
from tests.llm import corpus
from tests.llm.corpus import (
    replace_random_words,
    make_text_rows,
    generate_words,
    get_shingles,
    make_texts_df,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def test_minhash_estimates_jaccard_similarity(spark):
    base_words = generate_words(0, 600)
    minhash = MinHash(bands=100)
    rows = make_text_rows(
        *(replace_random_words(base_words, n, n) for n in (0, 5, 20, 60, 150, 600))
    )
    fingerprints_df = make_texts_df(spark, rows).withColumns(
        {
            "own": minhash.fingerprint("text"),
            "base": minhash.fingerprint(lit(rows[0][1])),
        }
    )
    for text, similarity in collect_sorted_rows(
        fingerprints_df, "text", minhash.likeness("own", "base")
    ):
        shingles = get_shingles(text, 5)
        base_shingles = get_shingles(rows[0][1], 5)
        assert similarity == pytest.approx(
            len(shingles & base_shingles) / len(shingles | base_shingles), abs=0.08
        )


def test_fingerprints_depend_only_on_full_text_shingle_set(spark):
    rows = corpus.make_edge_case_rows()
    rows += [(20, "ONE\n"), (21, f"{rows[3][1]} {' '.join(generate_words(9, 20_000))}")]
    actual = collect_sorted_rows(
        make_texts_df(spark, rows), "text", MinHash().fingerprint("text")
    )
    pairs = {
        (frozenset(get_shingles(text, 5)), fingerprint) for text, fingerprint in actual
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert dict(pairs)[frozenset()] == b"\xff" * 400


@pytest.mark.parametrize("crowd", [6, 1000])
def test_near_duplicates_match_exact_jaccard_with_large_buckets(
    spark, small_shelves, crowd
):
    texts = [
        replace_random_words(generate_words(n // 3, 200), n, n % 3 * (1 + n // 9))
        for n in range(60)
    ]
    texts += [
        replace_random_words(generate_words("crowd", 150), n, 1)
        for n in range(100, 180)
    ] + texts[:7]
    texts += [
        generate_words("passage", 100) + generate_words(-n, 30)
        for n in range(1000, 1040)
    ]
    rows = make_text_rows(*texts)
    result_df = MinHash().near_duplicates(make_texts_df(spark, rows), crowd=crowd)
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in corpus.compute_jaccard_components(rows, 5, 0.8)
    ]
    assert_rows_equal(result_df.drop("original_id"), expected)


def test_near_duplicates_handles_edge_cases_and_empty_input(spark):
    rows = corpus.make_edge_case_rows()
    rows += [(20, rows[3][1] + " more"), (21, rows[5][1]), (22, None)]
    documents_df = corpus.with_conflicting_columns(
        make_texts_df(spark, rows), "band", "component_id"
    )
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in corpus.compute_jaccard_components(rows, 5, 0.8)
    ]
    assert_rows_equal(
        MinHash().near_duplicates(documents_df).drop("original_id"), expected
    )
    assert MinHash().near_duplicates(make_texts_df(spark, [])).collect() == []
