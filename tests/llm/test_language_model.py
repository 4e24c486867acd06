"""Test the Bloom filter model against a dict-based reference, and the baseline against SQL."""

import zlib
from collections import Counter
from math import log10, sqrt

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from tallyard.llm import queries, sql
from tallyard.llm.kernels import ngrams, parcels
from tallyard.llm.language_model import BloomModel, score_unigram_baseline
from tallyard.llm.limits import FILTER_BYTES
from tests.llm import corpus
from tests.llm.corpus import make_text_rows, generate_words, make_texts_df
from tests.support import assert_matches_sql, assert_rows_equal, collect_sorted_rows


def tokenize_with_padding(text):
    return (" ", *corpus.words_of(text, fold_case=True), " ")


def compute_reference_scores(training_rows, rows, order):
    """Compute expected model scores from quantised n-gram counts, without Bloom filter error."""
    exact_counts = Counter(
        tokens[end - length : end]
        for tokens in (tokenize_with_padding(text) for _, text in training_rows)
        for end in range(2, len(tokens) + 1)
        for length in range(1, min(order, end) + 1)
    )
    upper_bounds = {
        gram: 1 << count.bit_length() for gram, count in exact_counts.items()
    }
    counts = {
        gram: sqrt(upper / 2 * (upper - 1)) for gram, upper in upper_bounds.items()
    }
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    smoothed_total = round(sum(unigram_counts)) + 0.1 * (len(unigram_counts) + 1)

    def estimate_probability(gram):
        if len(gram) == 1:
            return (counts.get(gram, 0) + 0.1) / smoothed_total
        context_count = counts.get(gram[:-1], 0)
        weight = 0.7 * context_count / (context_count + 100)
        return weight * counts.get(gram, 0) / (context_count or 1) + (
            1 - weight
        ) * estimate_probability(gram[1:])

    def score_tokens(tokens):
        grams = (tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1))
        return sum(log10(estimate_probability(gram)) for gram in grams)

    return [
        (doc_id, score_tokens(tokenize_with_padding(text))) for doc_id, text in rows
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_overprovisioned_filter_matches_reference_scores(spark, order):
    training_rows = make_text_rows(
        None, "A a A", *(generate_words(n % 20, 5 * n) for n in range(40))
    )
    rows = corpus.make_edge_case_rows()
    model = BloomModel.fit(
        make_texts_df(spark, training_rows), order, 8000, text_per_slice=5000
    )
    scored_df = model.score(make_texts_df(spark, rows)).select("doc_id", "score")
    assert_rows_equal(scored_df, compute_reference_scores(training_rows, rows, order))


def test_filter_never_undercounts_and_has_low_false_positive_rate():
    keys = np.arange(50_000, dtype=np.int32)
    counts = np.random.default_rng(0).zipf(2, 50_000)
    filter_slice = ngrams.build_filter_slice(
        pa.table({"bucket": [0], "keys": [keys], "counts": [counts]}), 10
    )
    bit_words = np.frombuffer(filter_slice["bits"][0].as_py(), np.uint64)
    get_levels = ngrams.BloomFilter(bit_words, np.array([0, len(bit_words)])).levels
    assert (get_levels(parcels.pack_address(0, keys)) >= np.log2(counts) // 1 + 1).all()
    assert (get_levels(parcels.pack_address(0, keys + len(keys))) > 0).mean() < 0.025


def test_scores_unchanged_when_filter_exceeds_broadcast_limit(
    spark, set_conf, small_shelves, tmp_path
):
    documents_df = corpus.with_conflicting_columns(
        make_texts_df(spark, corpus.make_edge_case_rows()), "score", "bits"
    )
    model = BloomModel.fit(documents_df.filter("doc_id != 3"), 3, text_per_slice=500)
    model.save(str(tmp_path))
    expected = collect_sorted_rows(model.score(documents_df), "doc_id", "text", "score")
    set_conf({FILTER_BYTES.key: "0"})
    scored_df = BloomModel.load(spark, str(tmp_path)).score(documents_df)
    assert_rows_equal(scored_df.select("doc_id", "text", "score"), expected)
    corpus.assert_conflicting_columns_preserved(scored_df)


def test_handles_empty_training_data_and_empty_input(spark):
    empty_df = make_texts_df(spark, [])
    single_row_df = make_texts_df(spark, [(1, "a b")])
    assert_rows_equal(BloomModel.fit(empty_df).score(single_row_df), [(1, "a b", 0.0)])
    assert BloomModel.fit(single_row_df).score(empty_df).collect() == []
    assert_rows_equal(
        score_unigram_baseline(single_row_df, lit(None).cast("boolean")),
        [(1, 3, 0, 0, 0.0)],
    )
    assert score_unigram_baseline(empty_df, lit(True)).collect() == []


def test_baseline_handles_edge_case_rows(spark, small_shelves):
    rows = corpus.make_edge_case_rows()
    counts = Counter(
        t
        for n, text in rows
        if n is not None and n > 3
        for t in tokenize_with_padding(text)[1:]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    numpy_rows = [
        (
            doc_id,
            len(freqs),
            (freqs > 0).sum(),
            counts.total(),
            np.log10((freqs + 0.1) / smoothed_total).sum(),
        )
        for doc_id, text in rows
        for freqs in [
            np.array([counts[token] for token in tokenize_with_padding(text)[1:]])
        ]
    ]
    documents_df = corpus.with_conflicting_columns(
        make_texts_df(spark, rows), "trains", "n_known"
    )
    scored_df = score_unigram_baseline(documents_df, col("doc_id") > 3)
    corpus.assert_conflicting_columns_preserved(scored_df)
    expected = [tuple(np.asarray(value).item() for value in row) for row in numpy_rows]
    assert_rows_equal(scored_df.select("doc_id", *scored_df.columns[-4:]), expected)


def test_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, data_dir
):
    documents = queries.read_documents(spark, data_dir).toArrow()
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in documents["doc_id"]
    ]
    connection = duckdb.connect().register(
        "documents", documents.append_column("held_out", [held_out_mask])
    )
    report_df = queries.language_model_scores(spark, data_dir)
    assert_matches_sql(
        report_df.drop("held_out", "score"), connection, sql.UNIGRAM_BASELINE
    )
    per_token_gains = collect_sorted_rows(
        report_df.filter("held_out"), expr("(score - base_score) / n_tokens")
    )
    assert np.median(per_token_gains) > 0
