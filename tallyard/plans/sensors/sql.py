"""DuckDB SQL versions of the sensor reports, excluding least-squares fits and sketches."""

_LOCAL_HOUR = "date_trunc('hour', ts + INTERVAL 3 HOUR)"

READINGS = "SELECT *, metadata.site, metadata.measurement FROM sensor_readings"


def hourly_means(readings_query: str) -> str:
    """Build SQL that aggregates flattened PM2.5 readings by site and observed hour."""
    return f"""
SELECT site, {_LOCAL_HOUR} AS local_hour, count(*) AS readings, avg(p2) AS p2
FROM ({readings_query})
WHERE measurement = 'P2' AND site IS NOT NULL AND ts IS NOT NULL AND isfinite(p2) AND p2 < 100
GROUP BY ALL"""


def hourly_series_sql(readings_query: str) -> str:
    """Build SQL that resamples flattened readings into a forward-filled hourly series."""
    return f"""
WITH observed AS ({hourly_means(readings_query)}),
hours AS (
    SELECT site, unnest(generate_series(min(local_hour), max(local_hour), INTERVAL 1 HOUR)) AS hour
    FROM observed GROUP BY site)
SELECT hours.site, hour AS local_hour, p2, hour != observed.local_hour AS is_filled
FROM hours ASOF JOIN observed ON hours.site = observed.site AND hour >= observed.local_hour"""


READINGS_PER_SITE = f"""
SELECT site, count(*) AS readings,
       coalesce(list_sort(list(DISTINCT measurement) FILTER (measurement IS NOT NULL)), [])
           AS measurements
FROM ({READINGS}) GROUP BY site"""

READINGS_PER_MEASUREMENT = f"""
SELECT measurement, count(*) AS readings, count(DISTINCT site) AS sites
FROM ({READINGS}) WHERE measurement IS NOT NULL GROUP BY measurement"""

SITE_EXTRACT = f"""
SELECT reading_id, ts + INTERVAL 3 HOUR AS local_ts, if(isnan(p2), NULL, p2) AS p2
FROM ({READINGS}) WHERE site = 11 AND measurement = 'P2'"""

HOURLY_MEASUREMENTS = f"""
WITH valued AS (
    SELECT site, measurement, {_LOCAL_HOUR} AS local_hour,
           CASE measurement WHEN 'P2' THEN p2 WHEN 'P1' THEN p1
               WHEN 'temperature' THEN temperature WHEN 'humidity' THEN humidity END AS value
    FROM ({READINGS}) WHERE site IS NOT NULL AND ts IS NOT NULL AND isfinite(value)),
hours AS (
    SELECT site, measurement,
           unnest(generate_series(min(local_hour), max(local_hour), INTERVAL 1 HOUR)) AS local_hour
    FROM valued GROUP BY site, measurement)
SELECT site, measurement, local_hour, count(value) AS readings, avg(value) AS mean_value
FROM hours LEFT JOIN valued USING (site, measurement, local_hour) GROUP BY ALL"""

HOURLY_SERIES = hourly_series_sql(READINGS)

_INDEXED_SERIES = f"""
SELECT *, row_number() OVER (PARTITION BY site ORDER BY local_hour) AS t,
       count(*) OVER (PARTITION BY site) AS n, t <= n * 9 // 10 AS trains
FROM ({HOURLY_SERIES})"""

WEEKLY_ROLLING_MEAN = f"""
SELECT site, local_hour, p2, if(t >= 168, avg(p2) OVER week, NULL) AS rolling_mean
FROM ({_INDEXED_SERIES}) WINDOW week AS (PARTITION BY site ORDER BY t ROWS 167 PRECEDING)"""

LAG_MATRIX = f"""
SELECT site, local_hour, p2, list_reverse(list(p2) OVER earlier) AS lags
FROM ({_INDEXED_SERIES})
WINDOW earlier AS (PARTITION BY site ORDER BY t ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING)
QUALIFY t > 26"""

SPLIT_BASELINE = f"""
SELECT site, count(*) FILTER (trains) AS train_hours, count(*) FILTER (NOT trains) AS test_hours,
       min(local_hour) FILTER (NOT trains) AS first_test_hour, any_value(mean) AS train_mean,
       avg(abs(p2 - mean)) FILTER (trains) AS baseline_mae
FROM (SELECT *, avg(p2) FILTER (trains) OVER (PARTITION BY site) AS mean FROM ({_INDEXED_SERIES}))
GROUP BY site"""

AUTOCORRELATION = f"""
WITH centred AS (
    SELECT site, t, n, p2 - avg(p2) OVER whole AS x
    FROM ({_INDEXED_SERIES}) WINDOW whole AS (PARTITION BY site)
    QUALIFY max(p2) OVER whole - min(p2) OVER whole >= 1e-9),
lagged AS (SELECT *, unnest(generate_series(0, ceil(10 * log10(n))::INT)) AS k FROM centred),
sums AS (
    SELECT a.site, a.n, k, sum(a.x * b.x) AS products
    FROM lagged a JOIN centred b ON a.site = b.site AND a.t - k = b.t
    WHERE k < a.n / 2 GROUP BY ALL),
ratios AS (
    SELECT *, products / first_value(products) OVER (PARTITION BY site ORDER BY k) AS acf FROM sums)
SELECT site, k::INT AS lag, acf,
       if(k = 0, 0, 1.96 * sqrt((1 + 2 * sum(if(k > 0, acf * acf, 0)) OVER lower) / n)) half_width
FROM ratios
WINDOW lower AS (PARTITION BY site ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

HOLDOUT_READINGS = f"""
SELECT reading_id, site, local_hour, if(isnan(p2), NULL, p2) AS p2
FROM (SELECT *, {_LOCAL_HOUR} AS local_hour FROM ({READINGS}) WHERE measurement = 'P2')
SEMI JOIN (SELECT site, local_hour FROM ({_INDEXED_SERIES}) WHERE NOT trains) USING (site, local_hour)"""
