"""Operators on a table's set of columns. None of them reads data."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType

from tallyard.functions import top_level
from tallyard.functions.numeric import finite_or_null, nan_to_null


def require_columns(
    df: DataFrame, names: Iterable[str], source: str = "the input"
) -> None:
    """Fail, naming all of them, if needed columns are absent."""
    require_names(df.columns, names, source)


def require_fields(found: StructType, needed: StructType, source: str) -> None:
    """`require_columns` for two schemas, nested fields included."""
    require_names(dict(nested_fields(found)), dict(nested_fields(needed)), source)


def require_names(found: Collection[str], needed: Iterable[str], source: str) -> None:
    """`require_columns` for the names that a source was found to have."""
    absent = [name for name in needed if name not in found]
    if absent:
        raise ValueError(f"{source} lacks the columns: {', '.join(absent)}")


def nested_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """The dotted name and the type of every field at any depth."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from nested_fields(field.dataType, f"{prefix}{field.name}.")


def align_columns(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """The keys, then the training features in their order; other columns are dropped."""
    require_columns(df, [*keys, *features], "the scoring input")
    return df.select(*keys, *features)


def drop_matching_columns(df: DataFrame, fragment: str) -> DataFrame:
    """Drop every column whose name contains `fragment`."""
    return df.drop(*(name for name in df.columns if fragment in name))


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Names of the columns that have one of the given SQL types."""
    return [name for name, data_type in df.dtypes if data_type in types]


def float_columns(df: DataFrame) -> list[str]:
    """Names of the columns that can hold NaN and infinities."""
    return columns_of_type(df, "double", "float")


def present_values(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """The named columns with NaN as null, so that null is the only kind of missing value."""
    floats = float_columns(df)
    return [
        nan_to_null(top_level(name)) if name in floats else top_level(name)
        for name in names
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Turn NaN and infinities into null in every floating-point column."""
    return df.withColumns({name: finite_or_null(name) for name in float_columns(df)})


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of all frames, matched by column name; a column that a frame lacks is null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )
