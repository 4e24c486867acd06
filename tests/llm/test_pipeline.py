"""End-to-end tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

import pytest
from pyspark.sql.functions import count

import corpus_pipeline
from tallyard.llm.tokenizer import PieceTokenizer
from tallyard.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import replace_random_words, generate_words
from tests.support import (
    assert_rows_equal,
    frame,
    collect_sorted_rows,
    write_parquet_input,
)

PASSAGE = generate_words("passage", 60)
CLEAN_DOCUMENTS = [generate_words(n, 120) for n in range(30)]
INJECTED_DOCUMENTS = {
    100: ["123", "..."],
    101: ["qwxz", "zzvq", "jjqx"],
    102: CLEAN_DOCUMENTS[0],
    103: replace_random_words(CLEAN_DOCUMENTS[1], 0, 1),
    104: generate_words(104, 90) + PASSAGE,
    105: PASSAGE + generate_words(105, 90),
    106: PASSAGE,
}
RESULT_COLUMNS = ("score", "lang_pred", "size", "n_removed", "position", "component_id")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("corpus")


@pytest.fixture(scope="module")
def stages(spark, folder):
    texts = {
        doc_id: " ".join(words)
        for doc_id, words in (*enumerate(CLEAN_DOCUMENTS), *INJECTED_DOCUMENTS.items())
    }
    rows = [
        (
            doc_id,
            text,
            "xa" if doc_id < 100 else None,
            [None, "a", "b"][doc_id % 3],
            len(text),
        )
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[2],
        (200, None, "xa", "a", None),
        (201, "", None, None, 0),
        (None,) * 5,
    ]
    documents_df = corpus.with_conflicting_columns(
        frame(spark, corpus.DOCUMENTS_SCHEMA, rows), *RESULT_COLUMNS
    )
    write_parquet_input(documents_df, folder / "documents.parquet")
    corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    stage_dfs = [
        read_table(spark, f"{folder}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    return [documents_df, *stage_dfs]


def collect_doc_ids(df):
    return sorted(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))


def test_stages_preserve_input_columns(stages):
    for stage_df in stages[1:-1]:
        assert stage_df.dtypes == stages[0].dtypes
        assert set(collect_sorted_rows(stage_df, *RESULT_COLUMNS)) == {RESULT_COLUMNS}
        corpus.assert_conflicting_columns_preserved(stage_df)


def test_removes_unknown_language_documents_and_duplicates(stages):
    assert collect_doc_ids(stages[1]) == sorted(
        [*range(30), 2, 102, 103, 104, 105, 106]
    )
    assert collect_doc_ids(stages[2]) == [*range(30), 104, 105, 106]


def test_substring_dedup_keeps_first_occurrence(stages):
    expected_words = dict(enumerate(CLEAN_DOCUMENTS)) | {
        104: INJECTED_DOCUMENTS[104],
        105: generate_words(105, 90),
    }
    expected = [
        (doc_id, " ".join(words), len(" ".join(words)))
        for doc_id, words in expected_words.items()
    ]
    assert_rows_equal(stages[3].select("doc_id", "text", "n_chars"), expected)


def test_sources_are_mixed_by_weight(stages):
    counts = dict(stages[4].groupBy("source").agg(count("*")).collect())
    assert [counts["a"], counts["b"], counts[None]] == pytest.approx(
        [32 / 6, 32 / 3, 16], abs=1
    )


def test_token_ids_decode_to_mixed_texts(stages):
    decoded_df = PieceTokenizer.load().decode(stages[5])
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == collect_sorted_rows(
        stages[4], "doc_id", "text"
    )
    assert sorted(collect_sorted_rows(decoded_df, "step")) == list(
        zip(range(stages[4].count()))
    )


def test_resumes_from_saved_stage_without_original_input(spark, folder, stages):
    resumed_df = corpus_pipeline.run(
        spark, f"{folder}/absent", f"{folder}/out", "sentencepiece"
    )
    assert collect_sorted_rows(
        resumed_df, "step", "doc_id", "ids"
    ) == collect_sorted_rows(stages[5], "step", "doc_id", "ids")
    with pytest.raises(ValueError, match="language_id, near_duplicates"):
        corpus_pipeline.run(spark, str(folder), first_stage="mixing")


def test_empty_corpus(spark, tmp_path):
    write_parquet_input(
        frame(spark, corpus.DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
