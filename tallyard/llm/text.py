"""Column expressions for whitespace-delimited text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from tallyard.functions import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def has_words(text: ColumnOrName) -> Column:
    """Return whether the text contains at least one word, or false for null."""
    return null_to_empty(text).rlike(WORD_PATTERN)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words, or zero for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def single_spaced(text: ColumnOrName) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return trim(
        regexp_replace(null_to_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
