"""Tests for substring deduplication against a brute-force sliding-window search."""

import random

import pytest

from tallyard.llm import queries, sql
from tallyard.llm.substrings import remove_repeats
from tests.llm import corpus
from tests.llm.corpus import make_text_rows, generate_words, make_texts_df, words_of
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("small_shelves")


def assert_matches_brute_force(spark, rows, window):
    results = remove_repeats(make_texts_df(spark, rows), window).collect()
    expected = [
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(remaining_words),
            " ".join(remaining_words),
        )
        for (doc_id, text), remaining_words in zip(
            rows, corpus.remove_duplicate_spans(rows, window), strict=True
        )
    ]
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text))) for r in results
    ]
    assert_rows_equal(actual, expected)
    words_by_doc = {doc_id: words_of(text) for doc_id, text in rows}
    for row in results:
        for start, length, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and length >= window
            source_span = words_by_doc[source_id][source_start : source_start + length]
            assert words_by_doc[row.doc_id][start : start + length] == source_span


def test_passages_around_window_size_at_every_alignment(spark):
    texts = []
    for offset in range(26):
        for length in (49, 50, 51):
            passage = generate_words(f"{offset} {length}", length)
            texts.append(generate_words(len(texts), offset) + passage)
            texts.append(["other"] * (offset % 3) + passage + ["end"])
    assert_matches_brute_force(spark, make_text_rows(*texts), 50)


@pytest.mark.parametrize("window", [2, 9, 12])
def test_random_texts_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [rng.choices(["a", "b"], k=rng.randint(0, 70)) for _ in range(80)]
    assert_matches_brute_force(spark, make_text_rows(*texts), window)


def test_overlapping_excerpts_near_duplicates_and_periodic_texts(spark):
    rng = random.Random(0)
    source_words = generate_words(0, 400)
    excerpts = (
        source_words[rng.randint(0, 200) : rng.randint(200, 400)] for _ in range(60)
    )
    texts = [generate_words(n, n % 30) + excerpt for n, excerpt in enumerate(excerpts)]
    texts += [corpus.replace_random_words(source_words, n, n % 7) for n in range(30)]
    texts += [
        ["la"] * 60,
        ["la"] * 300,
        ["la", "li"] * 100,
        ["li", "la"] * 26,
        generate_words(99, 70) * 2,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, make_text_rows(*texts), 50)


def test_removes_maximal_span_and_preserves_remaining_whitespace(spark):
    passage = generate_words(1, 137)
    text_with_repeat = "Before:\n\n" + "\t".join(passage) + " \nafter  it"
    rows = make_text_rows(["x"] * 7 + passage + ["y"], text_with_repeat)
    actual = collect_sorted_rows(
        remove_repeats(make_texts_df(spark, rows)), "doc_id", "text", "repeats"
    )
    expected_repeat = {"start": 1, "length": 137, "source_id": 0, "source_start": 7}
    assert actual == [(*rows[0], []), (1, "Before:\n\nafter  it", [expected_repeat])]


def test_handles_edge_cases_and_empty_input(spark):
    rows = corpus.make_edge_case_rows()
    assert_matches_brute_force(
        spark, [*rows, (20, rows[3][1][1000:]), (21, rows[5][1].upper())], 50
    )
    result_df = remove_repeats(
        corpus.with_conflicting_columns(make_texts_df(spark, rows), "n_words")
    )
    corpus.assert_conflicting_columns_preserved(result_df)
    assert_rows_equal(result_df.select("doc_id", "text"), rows)
    assert remove_repeats(make_texts_df(spark, [])).collect() == []


def test_sample_corpus_matches_sql_with_single_parquet_scan(
    spark, data_dir, corpus_duck, capsys
):
    report_df = queries.substring_dedup(spark, data_dir).drop("repeats")
    assert_matches_sql(report_df, corpus_duck, sql.WORDS_LEFT_AFTER_REPEATS)
    assert (
        get_physical_plan(report_df, capsys)
        .partition("Initial Plan")[0]
        .count("Scan parquet")
        == 1
    )
