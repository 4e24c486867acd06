"""DuckDB SQL equivalent of the input profile."""

from tallyard.plans.inputs.queries import CSV_INPUTS
from tallyard.plans.sql_parts import is_missing_sql, rounded_ratio_sql
from tallyard.sources.schemas import INPUT_SCHEMAS

_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}', '{field.name}', {position}, '{field.dataType.simpleString()}',
    count(*), {len(INPUT_SCHEMAS[table])},
    count(*) FILTER ({is_missing_sql(field.name, field.dataType.simpleString())}) FROM {table}"""
    for table in CSV_INPUTS
    for position, field in enumerate(INPUT_SCHEMAS[table], 1)
)

COLUMN_PROFILE = f"""
SELECT * EXCLUDE (missing), row_count - missing AS present_count,
       {rounded_ratio_sql("missing", "row_count")} AS null_share, missing > 0 AS has_nulls
FROM ({_COUNTS})
    counts (table_name, column_name, position, data_type, row_count, column_count, missing)"""
