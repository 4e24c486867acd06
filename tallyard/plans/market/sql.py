"""DuckDB SQL equivalents of the home market reports."""

from tallyard.plans.sql_parts import (
    COORDINATES_PATTERN,
    DECIMAL_PATTERN,
    box_stats_sql,
    histogram_sql,
    outlier_bounds_sql,
)

_VALIDATED_FEEDS = f"""
usd AS (
    SELECT *, regexp_replace(price_usd, '[$,]', '', 'g') AS amount,
        CASE WHEN property_type IS NULL OR place_with_parent_names IS NULL OR region IS NULL
                  OR lat_lon IS NULL OR price_usd IS NULL OR isfinite(area_m2) IS NOT TRUE
                  THEN 'missing_value'
             WHEN NOT regexp_full_match(lat_lon, '{COORDINATES_PATTERN}') THEN 'bad_coordinates'
             WHEN NOT regexp_full_match(amount, ' *{DECIMAL_PATTERN} *') THEN 'bad_price'
             ELSE 'kept' END AS outcome
    FROM home_feed_usd),
brl AS (
    SELECT *,
        if(property_type IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL
           AND isfinite(lat) AND isfinite(lon) AND isfinite(area_m2) AND isfinite(price_brl),
           'kept', 'missing_value') AS outcome
    FROM home_feed_brl)"""

MERGED_HOMES = f"""
WITH {_VALIDATED_FEEDS}
SELECT 1 AS feed, row_no, property_type, region,
       string_split(place_with_parent_names, '|')[3] AS state,
       try_cast(trim(split_part(lat_lon, ',', 1)) AS DOUBLE) AS lat,
       try_cast(trim(split_part(lat_lon, ',', 2)) AS DOUBLE) AS lon,
       area_m2, try_cast(trim(amount) AS DOUBLE) AS price_usd
FROM usd WHERE outcome = 'kept'
UNION ALL
SELECT 2, row_no, property_type, region, state, lat, lon, area_m2, price_brl / 3.19
FROM brl WHERE outcome = 'kept'"""

FEED_OUTCOMES = f"""
WITH {_VALIDATED_FEEDS}
SELECT feed, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM (SELECT 1 AS feed, outcome FROM usd UNION ALL SELECT 2, outcome FROM brl)
GROUP BY feed, outcome"""

MEAN_PRICE_BY_REGION = f"""
SELECT region, count(*) AS homes, avg(price_usd) AS mean_price_usd,
       row_number() OVER (ORDER BY avg(price_usd), region)::INT AS position
FROM ({MERGED_HOMES}) GROUP BY region"""

PRICE_HISTOGRAM = histogram_sql(MERGED_HOMES, "price_usd", "homes")

AREA_BOX_STATS = f"""
SELECT count(*) AS homes, {box_stats_sql("area_m2")} FROM ({outlier_bounds_sql(MERGED_HOMES, "area_m2")})"""

AREA_OUTLIERS = f"""
SELECT feed, row_no, area_m2, price_usd, side
FROM ({outlier_bounds_sql(MERGED_HOMES, "area_m2")}) WHERE side IS NOT NULL"""

STATE_PRICES = f"""
SELECT region, state, count(*) AS homes, avg(price_usd) AS mean_price_usd,
       CASE WHEN count(DISTINCT area_m2) > 1 AND count(DISTINCT price_usd) > 1
            THEN corr(area_m2, price_usd) END AS correlation
FROM ({MERGED_HOMES}) GROUP BY ALL"""

STATE_CORRELATIONS = f"""
SELECT region, state, homes,
       row_number() OVER (PARTITION BY region ORDER BY homes DESC, state)::INT AS position,
       round(correlation, 10) AS correlation
FROM ({STATE_PRICES}) WHERE state IS NOT NULL"""

STATE_POINTS = f"""
SELECT feed, row_no, area_m2, price_usd
FROM ({MERGED_HOMES}) WHERE region = 'South' AND state = 'Rio Grande do Sul'"""

PRICE_MAP_CELLS = f"""
SELECT floor(lat * 4) / 4 AS cell_lat, floor(lon * 4) / 4 AS cell_lon,
       count(*) AS homes, avg(price_usd) AS mean_price_usd
FROM ({MERGED_HOMES}) WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL"""

FIRST_HOMES = f"""
SELECT row_number() OVER (ORDER BY feed, row_no) AS position, feed, row_no, area_m2, price_usd
FROM ({MERGED_HOMES}) QUALIFY position <= 20000"""

MARKET_REPORT = f"""
WITH homes AS ({MERGED_HOMES}),
south AS (SELECT * FROM ({STATE_CORRELATIONS}) WHERE region = 'South'),
summaries AS (
    SELECT label, [count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25),
                   quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)] AS figures
    FROM (VALUES ('area_m2'), ('price_usd')) labels (label)
    LEFT JOIN (UNPIVOT homes ON area_m2, price_usd INTO NAME label VALUE x) USING (label)
    GROUP BY label)
SELECT 'describe' AS section, label,
       unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']) AS measure,
       unnest(figures) AS value
FROM summaries
UNION ALL SELECT 'region', region, 'mean_price', avg(price_usd) FROM homes GROUP BY region
UNION ALL SELECT 'south', state, 'homes', homes FROM south
UNION ALL SELECT 'south', state, 'correlation', correlation FROM south"""
