"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

from pyspark.sql.functions import lit

from tests.support import frame

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally but never for output columns.
CONFLICTING_COLUMNS = (
    "row",
    "shelf",
    "bucket",
    "keys",
    "count",
    "draw",
    "cell",
    "before",
    "total",
    "a.b",
)

_SYLLABLES = {
    "xa": "ka lo mi nu pe ra so ti".split(),
    "xb": "brü schä zwö ging pfel krach stoß dünk".split(),
    "xc": "жа бо ву ги де зя ки лю".split(),
}


def generate_words(seed, count, lang="xa"):
    """Generate `count` random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(count)
    ]


def replace_random_words(words, seed, n_replacements):
    """Replace `n_replacements` randomly chosen words with unique tokens."""
    positions = set(random.Random(seed).sample(range(len(words)), n_replacements))
    return [
        f"new{seed}-{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def make_text_rows(*texts):
    """Build (doc_id, text) rows from strings or lists of words."""
    return [
        (n, " ".join(text) if isinstance(text, list) else text)
        for n, text in enumerate(texts)
    ]


def make_edge_case_rows():
    """Build rows with null, empty, blank and very long texts, a duplicate and negative/null ids."""
    long_text = " ".join(generate_words(1, 60_000))
    normal_text = " ".join(generate_words(2, 80))
    rows = make_text_rows(
        None, "", " \t\n\x0b\x0c\r", long_text, "x" * 100_000, normal_text, "é \x00 😀"
    )
    return [*rows, rows[5], (-(2**62), "one"), (None, normal_text), (None, None)]


def with_conflicting_columns(documents_df, *extra_columns):
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each holding its own name as a literal."""
    return documents_df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(result_df):
    """Assert that each of `CONFLICTING_COLUMNS` appears exactly once with its value unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in distinct_rows] == [CONFLICTING_COLUMNS]


def make_texts_df(spark, rows):
    """Create a DataFrame with `doc_id` and `text` columns."""
    return frame(spark, TEXTS_SCHEMA, rows)


def words_of(text, fold_case=False):
    """Split text into words on ASCII whitespace."""
    text = (text or "").encode().lower().decode() if fold_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def get_shingles(text, size):
    """Return the set of lowercased `size`-word shingles. A shorter, non-blank text yields one."""
    words = words_of(text, fold_case=True)
    starts = range(max(len(words) - size, 0) + 1) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def find_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def compute_jaccard_edges(rows, size, similarity):
    """Return {(smaller id, larger id): Jaccard similarity} for all pairs meeting the threshold."""
    shingles = {
        doc_id: get_shingles(text, size) for doc_id, text in rows if doc_id is not None
    }
    threshold = Fraction(str(similarity))
    return {
        (id_a, id_b): len(a & b) / len(a | b)
        for (id_a, a), (id_b, b) in combinations(sorted(shingles.items()), 2)
        if a and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))
    }


def compute_jaccard_components(rows, size, similarity):
    """Return (doc_id, shingle count, component) per row with a non-null id, comparing all pairs."""
    shingles = {
        doc_id: get_shingles(text, size) for doc_id, text in rows if doc_id is not None
    }
    components = find_connected_components(
        shingles, compute_jaccard_edges(rows, size, similarity)
    )
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id])
        for doc_id, _ in rows
        if doc_id is not None
    ]


def remove_duplicate_spans(rows, window_size):
    """Return each row's words, dropping n-grams that also occur in a row with a smaller id."""

    def enumerate_ngrams(text):
        words = words_of(text)
        return enumerate(
            zip(*(words[offset:] for offset in range(window_size)), strict=False)
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    deduplicated = []
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate_ngrams(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        deduplicated.append(
            [
                word
                for pos, word in enumerate(words_of(text))
                if pos not in duplicate_positions
            ]
        )
    return deduplicated
