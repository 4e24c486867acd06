"""DuckDB SQL fragments shared across workflows."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
COORDINATES_PATTERN = f" *{DECIMAL_PATTERN} *, *{DECIMAL_PATTERN} *"


def finite(column: str) -> str:
    """Build an expression that replaces NaN and infinities with null, keeping the column name."""
    return f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"


def is_missing_sql(column: str, data_type: str) -> str:
    """Build a predicate that checks whether the column is null or NaN."""
    return (
        f"coalesce(isnan({column}), true)"
        if data_type == "double"
        else f"{column} IS NULL"
    )


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build a ratio of counts, rounded half to even to four decimals using integer arithmetic."""
    quotient = f"({numerator} * 10000 // {denominator})"
    remainder = f"({numerator} * 10000 % {denominator})"
    rounds_up = f"2 * {remainder} > {denominator} OR (2 * {remainder} = {denominator} AND {quotient} % 2 = 1)"
    return f"CASE WHEN {denominator} > 0 THEN ({quotient} + ({rounds_up})::INT) / 10000 END"


def histogram_sql(query: str, column: str, count_alias: str) -> str:
    """Build SQL for a histogram of `column` with ten equal-width bins."""
    return f"""
WITH points AS (SELECT {column} AS x FROM ({query})),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM points HAVING count(*) > 0),
bins AS (
    SELECT bin::INT AS bin, low + (bin - 1) * ((high - low) / 10) AS lower_edge,
           if(bin = 10, high, low + bin * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM span))
SELECT bin, lower_edge, upper_edge, count(x) AS {count_alias}
FROM bins LEFT JOIN points ON x >= lower_edge AND (x < upper_edge OR bin = 10)
GROUP BY ALL"""


def outlier_bounds_sql(query: str, column: str, window: str = "") -> str:
    """Build SQL that drops null values and adds window quartiles and the 1.5 * IQR outlier `side`."""
    return f"""
SELECT *, CASE WHEN {column} < q1 - 1.5 * (q3 - q1) THEN 'low'
               WHEN {column} > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM (
    SELECT *, quantile_cont({column}, 0.25) OVER w AS q1,
           quantile_cont({column}, 0.5) OVER w AS median, quantile_cont({column}, 0.75) OVER w AS q3
    FROM ({query}) WHERE {column} IS NOT NULL WINDOW w AS ({window}))"""


def box_stats_sql(column: str) -> str:
    """Build box plot aggregate expressions over the output of `outlier_bounds_sql`."""
    return f"""any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min({column}) FILTER (side IS NULL) AS whisker_low,
       max({column}) FILTER (side IS NULL) AS whisker_high, count(side) AS outliers"""
