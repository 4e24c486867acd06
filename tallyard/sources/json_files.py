"""Strict parsing of JSON Lines against a declared nested schema.

Spark's JSON reader coerces any value to a string, ignores trailing content after the object, and
does not report which field failed. This module parses with it, then re-reads only ambiguous
fields as variants to determine their JSON types.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    rtrim,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyard.operators.columns import nested_fields, require_names
from tallyard.sources.lines import add_row_numbers_in_file_order, with_rejection_reason
from tallyard.sources.schemas import ROW_NO, TEXT, TIME, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_UTC_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
)

# Matches strings that the reader may have coerced from a non-string JSON value.
_AMBIGUOUS_TYPE_PATTERN = r"^(?:[{\[]|(?:true|false|[-+.eE0-9]++)\z)"

# The variant types accepted for each declared column type.
_JSON_TYPES = {
    "string": "STRING",
    "long": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "struct": "OBJECT",
}


def read_json(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines, failing if a declared field is absent from every record.

    An explicit null counts as present. If the schema has `row_no` and the records do not, rows
    are numbered in file order.
    """
    df = spark.read.json(path, schema, mode="FAILFAST")
    if schema is None:
        return df
    names = list(dict(nested_fields(schema)))
    lines_df = spark.read.text(path).select(try_parse_json("value").alias("line"))
    presence_checks = (
        isnotnull(try_variant_get("line", f"$.{name}", "variant")) for name in names
    )
    parsed_count, *presence_flags = lines_df.agg(
        count("line"), *map(bool_or, presence_checks)
    ).first()
    present_names = [
        name
        for name, is_present in zip(names, presence_flags, strict=True)
        if is_present
    ]
    if not parsed_count:
        return df
    require_names([*present_names, ROW_NO], names, path)
    if ROW_NO in names and ROW_NO not in present_names:
        return add_row_numbers_in_file_order(
            df, [name for name in df.columns if name != ROW_NO]
        )
    return df


def parse_json_lines(
    lines_df: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Parse non-empty lines into the columns of `schema`, adding a `reason` for rejected lines.

    Fields not listed in `required` may be absent or null; undeclared fields are ignored.
    Top-level timestamps must be valid UTC timestamps such as 2024-02-03T04:05:06.789Z, with
    optional fractional seconds.
    """
    read_types = {
        field.name: TEXT if field.dataType == TIME else field.dataType
        for field in schema
    }
    envelope_schema = struct(
        items=ArrayType(struct(**read_types, _checksum=TEXT)), corrupt=TEXT
    )
    # The second item contains the checksum only if the line is exactly one JSON value.
    checksum = xxhash64("line_text").cast("string")
    envelope = concat(
        lit('{"items":['), "line_text", lit(',{"_checksum":'), checksum, lit("}]}")
    )
    parsed_df = lines_df.filter("line_text != ''").withColumn(
        "_read", from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    )

    is_single_value = expr("get(_read.items, 1)._checksum").eqNullSafe(checksum)
    reason = when(
        ~(is_single_value & col("line_text").rlike(r"^\s*\{")), "not a JSON object"
    )
    for name, data_type in nested_fields(schema):
        if data_type == TIME:
            is_invalid_timestamp = isnull(name) & isnotnull(_value(name))
            reason = reason.when(is_invalid_timestamp, f"{name} is not a UTC time")
        else:
            reason = reason.when(
                _has_wrong_type(name, data_type), f"{name} has the wrong type"
            )
        if name in required:
            reason = reason.when(isnull(name), f"{name} is missing")
    reason = reason.when(isnotnull("_read.corrupt"), "a field has the wrong type")

    columns = {
        f.name: (_parse_utc_timestamp if f.dataType == TIME else _value)(f.name)
        for f in schema
    }
    return with_rejection_reason(parsed_df.withColumns(columns), reason).drop(
        "_read", "file_path"
    )


def _value(name: str) -> Column:
    return expr(f"get(_read.items, 0).{name}")


def _parse_utc_timestamp(name: str) -> Column:
    text = _value(name)
    return when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), rtrim(text, lit("Z")).try_cast(TIME)
    )


def _has_wrong_type(name: str, data_type: DataType) -> Column:
    is_ambiguous = isnotnull("_read.corrupt")
    if data_type == TEXT:
        is_ambiguous = _value(name).rlike(_AMBIGUOUS_TYPE_PATTERN)
    variant = try_variant_get(try_parse_json("line_text"), f"$.{name}", "variant")
    allowed_types_pattern = f"^(VOID|{_JSON_TYPES[data_type.typeName()]})"
    return is_ambiguous & ~schema_of_variant(variant).rlike(allowed_types_pattern)
