"""Sentence-based licence detection (after German, Manabe and Inoue, 2010) using Spark built-ins.

Each text is split into sentences, which are normalised and mapped to known licence sentence ids.
The id sequence is then matched against ordered rules. This runs in a single pass with no shuffle.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyard.llm.licence_rules import CATEGORIES, STANDARD, Rule, Rulebook
from tallyard.llm.shelves import unpack_rows
from tallyard.llm.text import null_to_empty

# Notices are often line-wrapped and commented out, so only tag lines count as standalone sentences.
_TAG_LINE = r"(?im)^[^\w\n]{0,8}(?:spdx-license-identifier|licen[sc]e):.*"
_SENTENCE_END = r"(?<=[.!?])(?<!\b[vV]\.)\s|\n[^\w\n]{0,80}\n"
_NORMALISATIONS = (
    ("licenc", "licens"),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?<![0-9])\.|\.(?![0-9])|(?<=[0-9])\.0(?![0-9])", " "),
    ("[^a-z0-9.]+", " "),
    (r"(?: version | v ?|(?<=gpl)v?)(?=[0-9])", " "),
    ("^ | $", ""),
)


def scan_licences(documents: DataFrame, rulebook: Rulebook = STANDARD) -> DataFrame:
    """Detect the licences declared in each document's full text.

    Adds `sentence_ids` (the matched sentences in order), `licences` (the distinct SPDX names in
    order of appearance) and `category` (the most restrictive of their `CATEGORIES`). A licence
    named without a version is reported without one, and a grant of an unrecognised licence as
    `LicenseRef-Unknown`. Texts without a notice, including null and empty ones, get empty arrays
    and the category `none`. Each row is processed independently.
    """
    tagged = documents.select(
        struct("*").alias("row"),
        _extract_sentence_ids(null_to_empty("text"), rulebook).alias("sentence_ids"),
    )
    matched = tagged.withColumn(
        "licences", _match_rules(col("sentence_ids"), rulebook.rules)
    )
    rank_by_licence = {
        rule.licence: CATEGORIES.index(rule.category) for rule in rulebook.rules
    }
    ranks = map_from_arrays(
        lit(list(rank_by_licence)), lit(list(rank_by_licence.values()))
    )
    max_rank = array_max(transform("licences", lambda licence: ranks[licence]))
    category = coalesce(get(lit(list(CATEGORIES)), max_rank), lit("none"))
    return unpack_rows(matched.withColumn("category", category), documents)


def _extract_sentence_ids(text: Column, rulebook: Rulebook) -> Column:
    def match_sentence(sentence: Column) -> Column:
        is_grant = sentence.rlike(rulebook.grant) & ~sentence.rlike(rulebook.denial)
        tagged = when(is_grant, _tag_patterns(sentence, rulebook.names)).otherwise(
            sentence
        )
        return regexp_extract_all(
            _tag_patterns(tagged, rulebook.sentences), lit("<([^>]+)>")
        )

    sentences = split(regexp_replace(text, _TAG_LINE, "\n\n$0\n\n"), _SENTENCE_END)
    candidates = F.filter(
        sentences, lambda sentence: sentence.rlike(f"(?i){rulebook.keywords}")
    )
    normalised = transform(
        candidates,
        lambda sentence: _apply_replacements(lower(sentence), _NORMALISATIONS),
    )
    sentence_ids = flatten(transform(normalised, match_sentence))
    return when(text.rlike(f"(?i){rulebook.keywords}"), sentence_ids).otherwise(array())


def _match_rules(sentence_ids: Column, rules: Iterable[Rule]) -> Column:
    """Apply rules in order, replacing matched ids with their licence so no id is matched twice."""

    def build_pattern(rule: Rule) -> str:
        tokens = (token.partition("?") for token in rule.sentences.split())
        return "".join(f"(?:<{name}>){optional}" for name, optional, _ in tokens)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    matched = _apply_replacements(
        sequence, [(build_pattern(rule), f"({rule.licence})") for rule in rules]
    )
    licences = array_distinct(regexp_extract_all(matched, lit(r"\(([^)]+)\)")))
    return when(size(sentence_ids) > 0, licences).otherwise(array())


def _tag_patterns(sentence: Column, patterns: Mapping[str, str]) -> Column:
    return _apply_replacements(
        sentence, [(rf"\b(?:{p})\b", f"<{name}>") for name, p in patterns.items()]
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text
