"""Tests for word and connected-component kernels and word expressions against pure Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.kernels.sets import build_shingle_sets, smallest_reachable
from tallyard.llm.kernels.words import slices, split_words
from tallyard.llm.text import single_spaced, word_count
from tests.llm.corpus import (
    find_connected_components,
    make_edge_case_rows,
    get_shingles,
    make_texts_df,
    words_of,
)
from tests.support import assert_rows_equal

TEXT_LISTS = st.lists(
    st.none() | st.text("aAbÉé😀\x00\x1c  \t\n\x0b", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXT_LISTS, st.booleans())
def test_hashes_are_equal_iff_words_are_equal(texts, fold_case):
    actual = split_words(pa.array(["cut off", *texts], pa.string())[1:], fold_case)
    expected = [words_of(text, fold_case) for text in texts]
    assert actual.counts.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    pairs = set(zip(all_words, actual.hashes, strict=True))
    assert len(pairs) == len(set(all_words)) == len(set(actual.hashes))


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 4))
def test_shingle_set_sizes_match_reference(texts, shingle_size):
    distinct_shingles, row_indices, _ = build_shingle_sets(
        pa.array(texts, pa.string()), shingle_size
    )
    expected = [get_shingles(text, shingle_size) for text in texts]
    assert np.bincount(row_indices, minlength=len(texts)).tolist() == [
        len(s) for s in expected
    ]
    assert len(distinct_shingles) == len(set().union(*expected))


@given(TEXT_LISTS, st.integers(1, 50))
def test_slices_cover_every_row_once(texts, size):
    row_slices = slices(pa.array(texts, pa.string()), size)
    assert [text for row_slice in row_slices for text in texts[row_slice]] == texts


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), min_size=1))
def test_smallest_reachable_matches_connected_components(edges):
    high, low = zip(*edges, strict=True)
    actual = smallest_reachable(pa.table({"high": high, "low": low}))
    expected = {
        node: root
        for node, root in find_connected_components(high + low, edges).items()
        if node != root
    }
    assert dict(zip(*actual.to_pydict().values(), strict=True)) == expected


def test_word_count_and_whitespace_normalisation(spark):
    rows = [*make_edge_case_rows(), (9, "\ta  b\n\nc \r")]
    result_df = make_texts_df(spark, rows).select(
        word_count("text"), single_spaced("text")
    )
    assert_rows_equal(
        result_df, [(len(words_of(text)), " ".join(words_of(text))) for _, text in rows]
    )
