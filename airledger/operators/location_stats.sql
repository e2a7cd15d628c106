-- Per-place statistics for all time and each UTC month, written independently of the
-- Spark plan (row numbers instead of a histogram) to cross-check it in DuckDB.
WITH v AS (
    SELECT latitude, longitude, timezone('UTC', datetime) AS ts, aqi
    FROM hourly_readings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND aqi IS NOT NULL
),
tagged AS (
    SELECT 'All Time' AS timeframe, latitude, longitude, aqi FROM v
    UNION ALL
    SELECT strftime(ts, '%Y-%m (%B)') AS timeframe, latitude, longitude, aqi FROM v
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY timeframe, latitude, longitude ORDER BY aqi) AS rn,
           count(*) OVER (PARTITION BY timeframe, latitude, longitude) AS n
    FROM tagged
),
agg AS (
    SELECT timeframe, latitude, longitude,
           max(CASE WHEN rn = (50 * n + 99) // 100 THEN aqi END) AS p50_aqi,
           max(CASE WHEN rn = (10 * n + 99) // 100 THEN aqi END) AS p10_aqi,
           max(CASE WHEN rn = (1 * n + 99) // 100 THEN aqi END) AS p01_aqi,
           avg(CAST(aqi AS DOUBLE)) AS avg_aqi,
           CAST(sum(CASE WHEN aqi >= 80 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share_ge80,
           count(*) AS point_count
    FROM numbered
    GROUP BY timeframe, latitude, longitude
),
cells AS (
    SELECT *,
           CAST(least(greatest(floor((longitude + 180.0) / 360.0 * 262144.0), 0), 262143) AS BIGINT) AS gx,
           CAST(least(greatest(floor((latitude + 90.0) / 180.0 * 131072.0), 0), 131071) AS BIGINT) AS gy
    FROM agg
),
coded AS (
    SELECT *,
           list_sum(list_transform(range(35), lambda i:
               CASE WHEN i % 2 = 0 THEN (gx >> (17 - i // 2)) & 1 ELSE (gy >> (16 - i // 2)) & 1 END
               << (34 - i))) AS gcode
    FROM cells
)
SELECT timeframe, latitude, longitude,
       array_to_string(list_transform(range(7), lambda j:
           substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> (30 - 5 * j)) & 31) + 1 AS INTEGER), 1)), '')
           AS geohash,
       CAST(p50_aqi AS BIGINT) AS p50_aqi, CAST(p10_aqi AS BIGINT) AS p10_aqi, CAST(p01_aqi AS BIGINT) AS p01_aqi,
       avg_aqi, share_ge80, CAST(point_count AS BIGINT) AS point_count,
       CAST(p50_aqi * 100000000 + p10_aqi * 1000000 + p01_aqi * 10000 + CAST(round(avg_aqi) AS BIGINT) * 100
            + least(point_count, 99)
            - CASE WHEN point_count < 100 THEN 100000000000 ELSE 0 END AS BIGINT) AS sort_key
FROM coded
