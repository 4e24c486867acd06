"""CSV readers for files that share a header and for directories of files whose headers differ.

Spark's CSV reader maps all files in a scan to one header by position. `parse_csv_lines` maps
each file to its own header instead, using a fixed number of scans for any number of layouts.
"""

import re
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tallyard.functions import top_level
from tallyard.functions.categories import replace_values
from tallyard.functions.text import (
    MISSING_TOKENS,
    is_decimal,
    missing_to_null,
    parse_decimal,
    parse_integer,
)
from tallyard.operators.joins import join_lookup
from tallyard.runtime import MaterializedFrame, measure
from tallyard.sources.lines import (
    add_row_numbers_in_file_order,
    store_parsed,
    with_rejection_reason,
)
from tallyard.sources.schemas import HEADER_ALIASES, ROW_NO

# Match a field and its trailing comma, capturing the field without its enclosing quotes.
# Possessive quantifiers prevent a stack overflow on long fields.
_QUOTED_PATTERN = r'(?<=")[^"]*+(?:""[^"]*+)*+(?=",)'
_UNQUOTED_PATTERN = r'(?<!")[^,]*+'
_FIELD_PATTERN = f'"?({_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})"?,'
# As above, but the capture group is empty for a missing value.
_MISSING_PATTERN = "|".join(map(re.escape, MISSING_TOKENS))
_VALUE_PATTERN = f'(?:{_MISSING_PATTERN}),|"(?:{_MISSING_PATTERN})",|{_FIELD_PATTERN}'

_NUMBER_PARSERS: dict[DataType, Callable[[Column], Column]] = {
    DoubleType(): lambda text: parse_decimal(text, exponent=True),
    LongType(): parse_integer,
    IntegerType(): lambda text: parse_integer(text).try_cast("int"),
}

# Ordered from narrowest to widest. An integer column with nulls is inferred as double.
_INFERRED_TYPES = ["bigint", "double", "string"]

_COPIES_PER_ROW = 10_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, failing on values that cannot be cast to their type.

    Without a schema, types are inferred from all rows. If the schema has `row_no` and the file
    does not, rows are numbered in file order. With `multiline`, quoted fields may contain line
    breaks, but a file cannot be split across tasks.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
    )
    header_map = {
        HEADER_ALIASES.get(header, header): header for header in raw_df.columns
    }
    columns = [
        missing_to_null(top_level(header)).alias(name)
        for name, header in header_map.items()
    ]
    if schema is not None and ROW_NO in schema.names and ROW_NO not in header_map:
        text_df = add_row_numbers_in_file_order(raw_df, columns)
    else:
        text_df = raw_df.select(*columns)
    if schema is None:
        type_exprs = (
            _type_name(F.max(_type_rank(top_level(name)))).alias(name)
            for name in header_map
        )
        types = text_df.agg(*type_exprs).first().asDict()
    else:
        types = {
            f.name: f.dataType.simpleString() for f in schema if f.name in header_map
        }
    return text_df.withColumns(
        {name: _cast(top_level(name), dtype) for name, dtype in types.items()}
    )


def parse_csv_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-empty data line into `file_name`, typed columns, `reason` and `line_text`.

    Fields are resolved by header name: missing columns are null and unknown ones are ignored.
    `reason` holds the rejection reason and is null for valid lines.
    """
    parsed_df = _drop_headers(_parse_by_header(lines_df, schema))
    return parsed_df.select("file_name", *schema.names, "reason", "line_text")


def store_csv_lines(
    lines_df: DataFrame, schema: StructType, output: str, table: str
) -> DataFrame:
    """Write the result of `parse_csv_lines` to `table` and `quarantine`, scanning the text twice."""
    deferred = isnotnull("_header_of"), _get_repeated_headers
    return store_parsed(
        _parse_by_header(lines_df, schema),
        output,
        table,
        ["source_file", *schema.names],
        deferred,
    )


def infer_file_schemas(lines_df: DataFrame) -> DataFrame:
    """Return the narrowest type, row count and missing-value count for each column of each file.

    Lines whose field count differs from the header's are excluded.
    """
    headers = measure(_extract_headers(lines_df))
    lookup_df = headers.frame.drop("file_name")
    field_count = size("_header")
    valid_fields = when(size("_fields") == field_count, col("_fields"))
    stats_df = (
        _drop_headers(_split_lines(lines_df, replace(headers, frame=lookup_df)))
        .select("_file", posexplode(valid_fields).alias("_index", "_field"))
        .withColumn("_value", nullif("_field", lit("")))
        .groupBy("_file", "_index")
        .agg(
            F.max(_type_rank(col("_value"))).alias("_rank"),
            count("*").alias("row_count"),
            count_if(isnull("_value")).alias("missing_count"),
        )
    )
    fields_df = headers.frame.select(
        "*", posexplode("_header").alias("_index", "_name")
    )
    return fields_df.join(stats_df, ["_file", "_index"], "left").select(
        "file_name",
        expr("_index + 1 AS position"),
        col("_name").alias("column_name"),
        _type_name(col("_rank")).alias("inferred_type"),
        *(zeroifnull(name).alias(name) for name in ("row_count", "missing_count")),
    )


def _parse_by_header(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse all non-empty lines, including header lines, using each file's own header."""
    header = transform("_header", lambda name: replace_values(name, HEADER_ALIASES))
    field_indices = transform(
        lit(schema.names), lambda name: array_position(header, name) - 1
    )
    layouts_df = _extract_headers(lines_df).select(
        "_file",
        "_header_text",
        size("_header").alias("_width"),
        field_indices.cast("array<int>").alias("_places"),
    )
    text_columns, typed_columns = {}, {}
    reason = when(size("_fields") != col("_width"), "wrong number of fields")
    for index, field in enumerate(schema):
        name, text = field.name, col(f"_text{index}")
        text_columns[f"_text{index}"] = expr(f"get(_fields, get(_places, {index}))")
        if field.dataType == StringType():
            typed_columns[name] = when(text != "", _unescape_quotes(text))
        else:
            typed_columns[name] = _NUMBER_PARSERS[field.dataType](text)
            reason = reason.when((text != "") & isnull(name), f"{name} is not a number")
    text_df = _split_lines(lines_df, measure(layouts_df)).withColumns(text_columns)
    parsed_df = with_rejection_reason(text_df.withColumns(typed_columns), reason)
    return parsed_df.select(
        "file_name", *schema.names, "reason", "line_text", "_header_of"
    )


def _cast(text: Column, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        # Tools that store nullable integer columns as floats write values such as 12.0.
        text = regexp_replace(text, r"\.0*\z", "")
    return text.cast(data_type)


def _split(line_column: str, field: str) -> Column:
    return regexp_extract_all(concat(line_column, lit(",")), lit(field))


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, lit('""'), lit('"'))


def _type_rank(value: Column) -> Column:
    """Return the index in `_INFERRED_TYPES` of the narrowest type that can hold the value."""
    is_text = ~is_decimal(value, exponent=True)
    return when(is_text, 2).when(isnull(parse_integer(value)), 1).otherwise(0)


def _type_name(rank: Column) -> Column:
    return coalesce(get(lit(_INFERRED_TYPES), rank), lit("string"))


def _filter_non_empty_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and add a `_file` key to distinguish same-named files across directories."""
    key_columns = [
        name for name in ("file_path", "file_name") if name in lines_df.columns
    ]
    return lines_df.filter("line_text != ''").withColumn(
        "_file", concat_ws("\n", *key_columns)
    )


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first non-empty line as `_header_text` and its fields as `_header`."""
    return (
        _filter_non_empty_lines(lines_df)
        .groupBy("_file", "file_name")
        .agg(min_by("line_text", "line_no").alias("_header_text"))
        .withColumn(
            "_header",
            transform(_split("_header_text", _FIELD_PATTERN), _unescape_quotes),
        )
    )


def _split_lines(lines_df: DataFrame, headers: MaterializedFrame) -> DataFrame:
    """Join the non-empty lines to `headers` and split each line into `_fields`.

    `line_no` is not stable across scans, so header lines are identified by their text. Matching
    lines have `_header_of` set to their file key.
    """
    joined_df = join_lookup(
        _filter_non_empty_lines(lines_df.drop("line_no")), headers, ["_file"]
    )
    header_of = expr("if(line_text = _header_text, _file, NULL)")
    return joined_df.withColumns(
        {"_fields": _split("line_text", _VALUE_PATTERN), "_header_of": header_of}
    )


def _drop_headers(lines_df: DataFrame) -> DataFrame:
    is_data = isnull("_header_of")
    return lines_df.filter(is_data).unionByName(
        _get_repeated_headers(lines_df.filter(~is_data))
    )


def _get_repeated_headers(headers: DataFrame) -> DataFrame:
    """Return all but one occurrence of each file's header, since mid-file repeats count as data."""
    return (
        headers.groupBy(*headers.columns)
        .agg(expr("count(*) - 1 AS _repeats"))
        .filter("_repeats > 0")
        .withColumn(
            "_left", expr(f"explode(sequence(_repeats, 1, -{_COPIES_PER_ROW}))")
        )
        .repartition("_header_of", "_left")
        .withColumn(
            "_copy", expr(f"explode(sequence(1, least(_left, {_COPIES_PER_ROW})))")
        )
        .select(*headers.columns)
    )
