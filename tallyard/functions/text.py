"""Parse numbers, coordinates and tokens from free text. Unparseable input yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from tallyard.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent a missing value in delimited files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_SCIENTIFIC = _DECIMAL + r"(?:[eE][+-]?[0-9]++)?"


def _matches_fully(column: ColumnOrName, pattern: str) -> Column:
    return as_column(column).rlike(rf"^ *+{pattern} *+\z")


def strip_text(column: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(column, lit(WHITE_SPACE))


def keep_digits(column: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits, returning a string."""
    return regexp_replace(column, "[^0-9]+", "")


def missing_to_null(column: ColumnOrName) -> Column:
    """Replace values listed in `MISSING_TOKENS` with null."""
    text = as_column(column)
    tokens = split(lit(",".join(MISSING_TOKENS)), ",")
    return when(~array_contains(tokens, text), text)


def parse_integer(column: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, ignoring surrounding spaces."""
    return when(_matches_fully(column, _INTEGER), as_column(column).try_cast("bigint"))


def is_decimal(column: ColumnOrName, exponent: bool = False) -> Column:
    """Check whether the text is an optionally signed decimal, ignoring surrounding spaces."""
    return _matches_fully(column, _SCIENTIFIC if exponent else _DECIMAL)


def parse_decimal(column: ColumnOrName, exponent: bool = False) -> Column:
    """Parse the text as a double, returning null unless it satisfies `is_decimal`."""
    return when(is_decimal(column, exponent), as_column(column).try_cast("double"))


def parse_currency(column: ColumnOrName) -> Column:
    """Parse a currency amount such as `$154,020.10`."""
    return parse_decimal(replace(replace(column, lit("$")), lit(",")))


def is_coordinate_pair(column: ColumnOrName) -> Column:
    """Check whether the text is exactly two comma-separated decimal numbers."""
    return _matches_fully(column, f"{_DECIMAL} *+, *+{_DECIMAL}")


def split_coordinates(column: ColumnOrName) -> tuple[Column, Column]:
    """Split `lat,lon` into latitude and longitude; both are null if either fails to parse."""
    is_valid = is_coordinate_pair(column)
    lat, lon = (
        substring_index(column, ",", side).try_cast("double") for side in (1, -1)
    )
    return when(is_valid, lat), when(is_valid, lon)


def path_token(column: ColumnOrName, index: int, separator: str = "|") -> Column:
    """Return the token at 0-based `index` in a delimited path, or null if out of range."""
    escaped_separator = "".join(
        char if char.isalnum() else "\\" + char for char in separator
    )
    return get(split(column, escaped_separator, index + 2), index)


def last_digit(column: ColumnOrName) -> Column:
    """Parse the last character as an integer, returning null unless it is an ASCII digit."""
    last_char = substring(column, -1, 1)
    return when(last_char.between("0", "9"), last_char.try_cast("int"))


def matches_glob(column: ColumnOrName, pattern: str) -> Column:
    """Match against a case-sensitive glob pattern with the wildcards `*` and `?`.

    The glob is translated to LIKE so Spark can push its fixed prefix and suffix down to the scan.
    """
    glob_to_like = str.maketrans(
        {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": "\\\\"}
    )
    return as_column(column).like(pattern.translate(glob_to_like))
