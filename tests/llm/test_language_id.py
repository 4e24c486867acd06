"""Test language identification on synthetic languages and held-out sample documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import queries
from tallyard.llm.kernels import language
from tallyard.llm.language_id import LanguageFilters
from tallyard.llm.limits import FILTER_BYTES
from tests.llm import corpus
from tests.llm.corpus import make_text_rows, generate_words, make_texts_df
from tests.support import assert_rows_equal, frame, collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def filters(spark):
    doc_counts = {"xa": 60, "xb": 5, "xc": 5}
    rows = [
        (lang, " ".join(generate_words(n, 200, lang)))
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    edge_cases = [
        (None, "qqq www"),
        ("xb", None),
        ("xd", ""),
        ("xa", " ".join(generate_words(0, 200, "xb"))),
    ]
    return LanguageFilters.fit(
        corpus.with_conflicting_columns(
            frame(spark, LABELLED_SCHEMA, rows + edge_cases), "gram"
        )
    )


def test_identifies_short_uppercase_and_mixed_language_texts(spark, filters, tmp_path):
    texts = (
        generate_words(70, 2, "xb"),
        " ".join(generate_words(71, 9, "xc")).upper(),
        generate_words(72, 3),
    )
    rows = make_text_rows(
        *texts, generate_words(73, 5000) + generate_words(74, 9000, "xc"), "qqq www yyy"
    )
    filters.save(str(tmp_path))
    predictions_df = LanguageFilters.load(spark, str(tmp_path)).identify(
        make_texts_df(spark, rows)
    )
    _, languages, scores = zip(
        *collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score"),
        strict=True,
    )
    assert languages == ("xb", "xc", "xa", "xc", "xa")
    assert min(scores[:3]) > 0.9 > scores[3] > 0.5 and scores[4] == 0


def test_handles_edge_case_rows(spark, filters):
    rows = [*corpus.make_edge_case_rows(), (20, "12 … ½ 😀")]
    predictions_df = filters.identify(
        corpus.with_conflicting_columns(make_texts_df(spark, rows), "score", "lang")
    )
    corpus.assert_conflicting_columns_preserved(predictions_df)
    assert_rows_equal(predictions_df.select("doc_id", "text"), rows)
    for text, predicted, score in collect_sorted_rows(
        predictions_df, "text", "lang_pred", "score"
    ):
        assert (predicted == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (predicted != "und")


def test_handles_empty_training_data_and_empty_input(spark, filters):
    untrained = LanguageFilters.fit(frame(spark, LABELLED_SCHEMA, []))
    assert_rows_equal(
        untrained.identify(make_texts_df(spark, [(1, "a")])), [(1, "a", "und", 0.0)]
    )
    assert filters.identify(make_texts_df(spark, [])).collect() == []


def test_rejects_filters_above_broadcast_limit(spark, filters, set_conf):
    set_conf({FILTER_BYTES.key: "1000"})
    with pytest.raises(ValueError, match="3 languages"):
        filters.identify(make_texts_df(spark, []))


def test_supports_more_than_eight_languages(spark):
    rng = random.Random(0)
    alphabets = {
        f"x{n}": rng.sample("abcdefghijklmnopqrstuvwxyz", 5) + [" "] for n in range(20)
    }

    def make_labelled_df(length):
        rows = [
            (lang, "".join(rng.choices(alphabet, k=length)))
            for lang, alphabet in alphabets.items()
        ]
        return frame(spark, LABELLED_SCHEMA, rows)

    predictions_df = LanguageFilters.fit(make_labelled_df(9000)).identify(
        make_labelled_df(80)
    )
    assert predictions_df.filter("lang = lang_pred").count() == 20


def test_classify_corrects_for_false_positives_of_saturated_filter():
    text = pa.array([" ".join(generate_words(0, 300) + generate_words(0, 100, "xb"))])
    training_text = pa.array([" ".join(generate_words(0, 300))])
    training_ngrams = np.concatenate(
        [ngrams for ngrams, _ in language.extract_ngrams(training_text)]
    )

    def make_bitmap(ngrams):
        table = pa.table(
            {"lang": ngrams, "total": ngrams, "gram": ngrams.astype(np.int32)}
        )
        return language.build_bitmap(table, 1 << 16)["bitmap"][0].as_py()

    noise = np.random.default_rng(0).integers(0, 2**31, 60_000)
    sliced_filters = language.SlicedFilters.build(
        ("crowded", "xa"), [make_bitmap(noise), make_bitmap(training_ngrams)]
    )
    prediction = sliced_filters.classify(text)[0].as_py()
    assert (
        prediction["lang"] == "xa"
        and prediction["score"] < sliced_filters.false_rates[0]
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir, corpus_duck):
    labels = dict(corpus_duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = (
        queries.language_predictions(spark, data_dir).filter("held_out").collect()
    )
    eval_rows = [
        row for row in held_out if labels[row.doc_id] and row.lang_pred != "und"
    ]
    assert len(eval_rows) > len(labels) / 6
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in eval_rows]) > 0.97
