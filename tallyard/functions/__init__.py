"""Column expressions that use only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def top_level(name: str) -> Column:
    """Reference a top-level column, quoting its name so dots are not parsed as nested fields."""
    return col("`" + name.replace("`", "``") + "`")
