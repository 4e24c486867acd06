"""DuckDB SQL equivalents of the listing reports, excluding fitted models and sketches."""

from tallyard.plans.sql_parts import (
    COORDINATES_PATTERN,
    DECIMAL_PATTERN,
    finite,
    is_missing_sql,
    histogram_sql,
)
from tallyard.sources.schemas import LISTING_FILE

IS_TRAINING_FILE = (
    "source_file GLOB 'mexico-city-*.csv' AND NOT contains(source_file, 'test')"
)
NUMBER_PATTERN = f" *{DECIMAL_PATTERN}([eE][+-]?[0-9]+)? *"

_NULL_IF_SPARSE = ",\n".join(
    f"if(2 * count({name}) OVER file >= count(*) OVER file, {name}, NULL) AS {name}"
    for name in (
        "lat",
        "lon",
        "borough",
        "surface_total_in_m2",
        "floor_no",
        "rooms",
        "expenses",
    )
)


def _trim_flags_sql(market_filter: str, keys: str) -> str:
    # The bounds need a tolerance: DuckDB's interpolation between equal values can be inexact.
    return f"""
SELECT *, is_matched AND area BETWEEN area_low - 1e-9 AND area_high + 1e-9 AS is_kept
FROM (
    SELECT *, quantile_cont(area, 0.1) OVER file AS area_low,
           quantile_cont(area, 0.9) OVER file AS area_high
    FROM (
        SELECT *, string_split(place_with_parent_names, '|')[3] AS place,
               {market_filter} AND isfinite(price_aprox_usd) AND price_aprox_usd < 100000 AS is_matched,
               if(is_matched AND isfinite(surface_covered_in_m2), surface_covered_in_m2, NULL) area
        FROM apartment_listings WHERE {IS_TRAINING_FILE})
    WINDOW file AS (PARTITION BY {keys}))"""


def _prepared_listings_sql(market_filter: str, keys: str) -> str:
    return f"""
SELECT row_no, {keys}, price_aprox_usd, surface_covered_in_m2, {_NULL_IF_SPARSE}
FROM (
    SELECT row_no, {keys}, price_aprox_usd, surface_covered_in_m2,
           if(regexp_full_match(lat_lon, '{COORDINATES_PATTERN}'), string_split(lat_lon, ','), NULL) pair,
           trim(pair[1])::DOUBLE AS lat, trim(pair[2])::DOUBLE AS lon,
           string_split(place_with_parent_names, '|')[2] AS borough,
           {finite("surface_total_in_m2")}, {finite("floor_no")}, {finite("rooms")},
           {finite("expenses")}
    FROM ({_trim_flags_sql(market_filter, keys)}) WHERE is_kept)
WINDOW file AS (PARTITION BY {keys})"""


_IS_CAPITAL_APARTMENT = "contains(place_with_parent_names, 'Distrito Federal') AND property_type = 'apartment'"
_FLAGGED_LISTINGS = _trim_flags_sql(_IS_CAPITAL_APARTMENT, "source_file")

PREPARED_LISTINGS = _prepared_listings_sql(_IS_CAPITAL_APARTMENT, "source_file")
PREPARED_MARKETS = _prepared_listings_sql(
    "place IS NOT NULL AND property_type IS NOT NULL",
    "source_file, place, property_type",
)

TRIM_REPORT = f"""
SELECT source_file, count(*) AS rows_read, count(*) FILTER (is_matched) AS rows_matched,
       area_low, area_high, count(*) FILTER (is_kept) AS rows_kept
FROM ({_FLAGGED_LISTINGS}) GROUP BY ALL"""

_NULL_FRACTIONS = "\nUNION ALL\n".join(
    f"""SELECT source_file, '{field.name}' AS column_name,
    avg(({is_missing_sql(field.name, field.dataType.simpleString())})::INT) AS null_share
    FROM apartment_listings GROUP BY source_file""" for field in LISTING_FILE
)

SPARSE_COLUMNS = f"""
SELECT *, null_share > 0.5 AS is_sparse,
       min(null_share) OVER (PARTITION BY column_name) > 0.5 AS sparse_everywhere
FROM ({_NULL_FRACTIONS})"""

_IMPUTED = ",\n".join(
    f"if(isfinite({name}), {name}, (SELECT coalesce(avg(p.{name}), 0) FROM prepared p)) AS {name}"
    for name in ("surface_covered_in_m2", "lat", "lon")
)

ENCODED_APARTMENTS = f"""
WITH prepared AS ({PREPARED_LISTINGS}),
boroughs AS (SELECT borough, min(row_no) AS first_seen FROM prepared GROUP BY borough)
SELECT row_no, {_IMPUTED},
       coalesce((SELECT list((b.borough IS NOT DISTINCT FROM s.borough)::INT ORDER BY first_seen)
                 FROM boroughs b), []) AS borough_indicators
FROM apartment_scoring s"""

PRICE_HISTOGRAM = histogram_sql(PREPARED_LISTINGS, "price_aprox_usd", "listings")

PRICE_MAP_CELLS = f"""
SELECT floor(lat * 128) / 128 AS cell_lat, floor(lon * 128) / 128 AS cell_lon,
       count(*) AS listings, avg(price_aprox_usd) AS mean_price_usd
FROM ({PREPARED_LISTINGS}) WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL"""

CSV_CELLS = """
split AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] fields
    FROM listing_csv_lines WHERE line_text != ''),
headers AS (SELECT file_name, fields AS names FROM split WHERE is_header),
cells AS (
    SELECT file_name, line_no, unnest(names) AS name, generate_subscripts(names, 1) AS position,
           unnest([if(field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'),
                      NULL, field) FOR field IN fields]) AS value
    FROM split JOIN headers USING (file_name) WHERE NOT is_header AND len(fields) = len(names))"""

FILE_SCHEMAS = f"""
WITH {CSV_CELLS},
columns AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
    FROM headers)
SELECT file_name, columns.position, column_name,
       CASE WHEN count(line_no) = 0 THEN 'string'
            WHEN count(line_no) = count(try_cast(trim(value) AS BIGINT))
                 FILTER (regexp_full_match(value, ' *[+-]?[0-9]+ *')) THEN 'bigint'
            WHEN bool_and(value IS NULL OR regexp_full_match(value, '{NUMBER_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) AS row_count, count(line_no) - count(value) AS missing_count
FROM columns LEFT JOIN cells USING (file_name, position) GROUP BY ALL"""
