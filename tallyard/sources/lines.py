"""Read text files as DataFrames of lines, and quarantine lines that fail to parse.

A logical file is either a regular file in the directory or, if too large for a single writer, a
`file_name=NAME` subdirectory of part files in name order, as written by `partitionBy("file_name")`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
    when,
)

from tallyard.functions import ColumnOrName
from tallyard.operators.ranking import with_position
from tallyard.runtime import materialize
from tallyard.sources.schemas import ROW_NO, TEXT, struct
from tallyard.sources.store import MultiTableWrite

QUARANTINE_SCHEMA = struct(file_name=TEXT, line_text=TEXT, reason=TEXT)

_PARTITION_DIR_PREFIX = "/file_name="


def read_lines(
    spark: SparkSession, input_dir: str, file_filter: Column | None = None
) -> DataFrame:
    """Read a directory of text files as `file_name`, `file_path`, `line_no` and `line_text`.

    `file_filter` is a predicate on `file_name`; non-matching files are not opened. Large files are
    split across tasks, so `line_no` is only a sort key for a file's lines within a single scan.
    Name and path together identify a file; a multi-part file uses its parent directory's path.
    """
    lines_df = spark.read.text(input_dir, lineSep="\n").withColumns(_line_columns())
    if file_filter is not None:
        lines_df = lines_df.filter(file_filter)
    logical_path = substring_index("_metadata.file_path", _PARTITION_DIR_PREFIX, 1)
    return lines_df.select(
        "file_name",
        logical_path.alias("file_path"),
        scan_order().alias("line_no"),
        "line_text",
    )


def stream_lines(spark: SparkSession, input_dir: str, **options: object) -> DataFrame:
    """Stream `file_name` and `line_text` from files as they arrive in a directory."""
    reader = spark.readStream.options(**options)
    text_df = reader.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    return text_df.withColumns(_line_columns()).select("file_name", "line_text")


def scan_order() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )


def add_row_numbers_in_file_order(
    scan_df: DataFrame, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Select `columns` from a file scan and add a global `row_no`, ordered by path and position."""
    keyed_df = materialize(scan_df.select(*columns, scan_order().alias("_order")))
    return with_position(keyed_df, ["_order"], into=ROW_NO).drop("_order")


def store_parsed(
    parsed_df: DataFrame,
    output: str,
    table: str,
    columns: Sequence[str],
    deferred: tuple[Column, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """Write `columns` of the accepted lines to `table`, and rejected lines to `quarantine`.

    Lines are parsed and written once. `deferred` pairs a predicate selecting lines that need a
    second pass with a function that takes all such lines and returns those to keep. Returns the
    stored `table`.
    """
    writer = MultiTableWrite(parsed_df.sparkSession, output)
    target_table = when(isnull("reason"), table).otherwise("quarantine")
    df = parsed_df.withColumn("source_file", col("file_name"))
    if deferred is None:
        writer.add(df, target_table)
    else:
        is_deferred, resolve_deferred = deferred
        writer.add(df, when(is_deferred, "held").otherwise(target_table))
        writer.add(resolve_deferred(writer.read("held", df.schema)), target_table)
    writer.publish("quarantine", QUARANTINE_SCHEMA)
    return writer.publish(table, df.select(*columns).schema)


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, with `file_name` renamed to `source_file`."""
    accepted_df = parsed_df.filter(isnull("reason")).drop("line_text", "reason")
    return accepted_df.withColumnRenamed("file_name", "source_file")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, text and rejection reason."""
    return parsed_df.filter(isnotnull("reason")).select(*QUARANTINE_SCHEMA.names)


def with_rejection_reason(lines_df: DataFrame, reason: Column) -> DataFrame:
    """Add `reason`, and set `line_text` to null for accepted lines to reduce row size."""
    validated_df = lines_df.withColumn("reason", reason)
    return validated_df.withColumn(
        "line_text", expr("if(reason IS NULL, NULL, line_text)")
    )


def _line_columns() -> dict[str, Column]:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = col("_metadata.file_path")
    base_name = col("_metadata.file_name")
    is_part_file = path.contains(_PARTITION_DIR_PREFIX)
    partition_value = substring_index(
        substring_index(path, _PARTITION_DIR_PREFIX, -1), "/", 1
    )
    # A part file's directory name is encoded twice: as a partition value and as a URI.
    decoded_name = when(
        is_part_file, percent_decode(percent_decode(partition_value))
    ).otherwise(percent_decode(base_name))
    return {
        "file_name": when(path.contains("%"), decoded_name)
        .when(is_part_file, partition_value)
        .otherwise(base_name),
        "line_text": expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
        ),
    }
