"""Dictionary lookups and ordinal columns.

An ordinal column is a string column whose levels are stored in its metadata in ascending order.
Parquet preserves that metadata, so the ordering survives a write and read.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    create_map,
    lit,
    nvl2,
    try_element_at,
    when,
)

from tallyard.functions import ColumnOrName, as_column

LEVELS_METADATA_KEY = "ordered_levels"


def map_values(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up each value in `mapping`, which may have a None key; unmapped values become null."""
    value = as_column(column)
    entries = [
        lit(item) for entry in mapping.items() if entry[0] is not None for item in entry
    ]
    mapped = try_element_at(create_map(*entries), value) if entries else lit(None)
    return nvl2(value, mapped, lit(mapping[None])) if None in mapping else mapped


def replace_values(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Replace values using `mapping`, leaving unmapped values unchanged."""
    value = as_column(column)
    return when(value.isin(*mapping), map_values(value, mapping)).otherwise(value)


def to_ordinal(name: str, levels: Sequence[str]) -> Column:
    """Convert the named column to an ordinal column; values not in `levels` become null."""
    value, level_list = col(name), list(levels)
    is_valid_level = array_contains(lit(level_list), value)
    return when(is_valid_level, value).alias(
        name, metadata={LEVELS_METADATA_KEY: level_list}
    )


def get_ordinal_levels(df: DataFrame, name: str) -> list[str]:
    """Return the levels of an ordinal column in ascending order."""
    metadata = df.schema[name].metadata
    if LEVELS_METADATA_KEY not in metadata:
        raise ValueError(f"{name} is not an ordered category")
    return metadata[LEVELS_METADATA_KEY]


def ordinal_rank(df: DataFrame, name: str) -> Column:
    """Return the 1-based rank of each value among the column's levels, preserving nulls."""
    return array_position(lit(get_ordinal_levels(df, name)), col(name))


def is_at_least_level(df: DataFrame, name: str, level: str) -> Column:
    """Check whether an ordinal column is at or above `level`. Supports predicate pushdown."""
    levels = get_ordinal_levels(df, name)
    if level not in levels:
        raise ValueError(f"{level!r} is not a level of {name}")
    return col(name).isin(levels[levels.index(level) :])
