"""Tests for the trie-based Viterbi tokenizer against SentencePiece and exhaustive search."""

from struct import pack

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tallyard.llm import queries
from tallyard.llm.kernels import pieces as piece_kernels
from tallyard.llm.kernels.pieces import Codec, Lattice
from tallyard.llm.tokenizer import PieceTokenizer
from tests.llm import corpus
from tests.llm.corpus import make_texts_df
from tests.support import assert_rows_equal, frame, collect_sorted_rows

# Appending these bytes to a model file overrides its model type with "unigram".
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"
# Synthetic user-defined symbols that nest, overlap and break up regular pieces.
SYMBOLS = ("<sep>", "<sep><sep>", "p><", "hei", "▁[x]", "\n\n")
SPACES = st.integers(0, 70).map(lambda count: " " * count)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.load()


@pytest.fixture(scope="module")
def codec(tokenizer):
    return Codec(tokenizer.model)


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(st.text("aeinrst  .=-\r\n▁é梦😀") | st.text() | SPACES))
def test_encode_and_decode_match_sentencepiece(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [codec.processor.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_segmentation_matches_sentencepiece(tokenizer, codec):
    # SentencePiece sums scores in float32, where the space pieces' -1e9 would swamp other scores.
    unigram_codec = Codec(
        tokenizer.model.replace(pack("<f", -1e9), pack("<f", -4e4))
        + UNIGRAM_TRAINER_SPEC
    )
    texts = [
        "internationalisation is understandable",
        "the\nweather therefore thereafter",
    ]
    actual = unigram_codec.encode(pa.array(texts)).to_pylist()
    assert (
        actual == unigram_codec.processor.encode(texts) != codec.processor.encode(texts)
    )


@pytest.fixture(scope="module")
def codec_with_symbols(tokenizer):
    # Protobuf records prepended to a model file become its first pieces.
    records = (
        b"\x0a%c%s\x18\x04" % (len(data), data) for data in map(str.encode, SYMBOLS)
    )
    return Codec(
        b"".join(b"\x0a%c%s" % (len(data), data) for data in records) + tokenizer.model
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([*SYMBOLS, *"<>in ", "the", "梦"])).map("".join))
)
def test_user_defined_symbols_are_not_split(codec_with_symbols, texts):
    ids = codec_with_symbols.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        codec_with_symbols.processor.encode(text) for text in texts
    ]
    assert codec_with_symbols.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.floats(-9, -0.1)),
    st.sets(st.text("ab", min_size=1, max_size=8)),
)
def test_segmentation_is_optimal_with_shared_prefixes(pieces, words):
    scores = {"a": -3.0, "b": -4.0, **pieces}

    def compute_best_score(word):
        candidate_scores = [
            scores[p] + compute_best_score(word[len(p) :])
            for p in scores
            if word.startswith(p)
        ]
        return max(candidate_scores, default=0)

    for word, segmentation in zip(
        sorted(words), Lattice(scores, False).split(sorted(words)), strict=True
    ):
        assert "".join(segmentation) == word
        assert sum(map(scores.get, segmentation)) == pytest.approx(
            compute_best_score(word)
        )


def test_edge_case_rows_round_trip(spark, tokenizer, codec):
    rows = [*corpus.make_edge_case_rows(), (20, "  <s> <0x41> ")]
    encoded_df = tokenizer.encode(
        corpus.with_conflicting_columns(make_texts_df(spark, rows), "ids")
    )
    corpus.assert_conflicting_columns_preserved(encoded_df)
    for text, ids, n_tokens, round_trips in collect_sorted_rows(
        encoded_df, "text", "ids", "n_tokens", "round_trip"
    ):
        assert ids == (None if text is None else codec.processor.encode(text))
        assert round_trips and n_tokens == len(ids or [])
    assert_rows_equal(
        tokenizer.decode(encoded_df.drop("text")).select("doc_id", "text"), rows
    )
    assert tokenizer.decode(tokenizer.encode(make_texts_df(spark, []))).collect() == []


def test_ids_align_with_rows_when_batch_spans_multiple_tries(
    spark, tokenizer, codec, monkeypatch
):
    monkeypatch.setattr(piece_kernels, "_TRIE_TEXT_BYTES", 500)
    rows = corpus.make_text_rows(*(corpus.generate_words(n, n) for n in range(80)))
    encoded_df = tokenizer.encode(make_texts_df(spark, rows)).select("doc_id", "ids")
    assert_rows_equal(
        encoded_df, [(doc_id, codec.processor.encode(text)) for doc_id, text in rows]
    )


def test_lossy_round_trips_and_invalid_token_ids(spark, tokenizer):
    assert collect_sorted_rows(
        tokenizer.encode(make_texts_df(spark, [(1, "a▁b")])), "round_trip"
    ) == [(False,)]
    # The malformed UTF-8 byte and the invalid token IDs are synthetic.
    malformed_df = spark.range(1).select(
        unhex(lit("61FF")).cast("string").alias("text")
    )
    assert collect_sorted_rows(
        tokenizer.decode(tokenizer.encode(malformed_df)), "text"
    ) == [("a�",)]
    ids_df = frame(spark, "ids array<int>", [([1, 264, 258, -1, None, 10**6, 2],)])
    assert collect_sorted_rows(tokenizer.decode(ids_df), "text") == [
        ("a�" + " ⁇ " * 3,)
    ]


def test_sample_corpus_matches_sentencepiece(spark, data_dir, corpus_duck, codec):
    rows = corpus_duck.sql(
        "SELECT doc_id, text FROM documents WHERE text NOTNULL"
    ).fetchall()
    report_df = queries.piece_encoding(spark, data_dir).filter(
        "round_trip AND ids IS NOT NULL"
    )
    actual = dict(collect_sorted_rows(report_df, "doc_id", "ids"))
    assert actual == {doc_id: codec.processor.encode(text) for doc_id, text in rows}
