-- Timeframes with statistics in plain string order (months, then 'All Time'), with places.
WITH v AS (
    SELECT latitude, longitude, strftime(timezone('UTC', datetime), '%Y-%m (%B)') AS m
    FROM hourly_readings
    WHERE aqi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), t AS (
    SELECT m AS timeframe, count(DISTINCT (latitude, longitude)) AS places FROM v GROUP BY m
    UNION ALL
    SELECT 'All Time', count(DISTINCT (latitude, longitude)) FROM v HAVING count(*) > 0
)
SELECT CAST(row_number() OVER (ORDER BY timeframe) - 1 AS INTEGER) AS position, timeframe, places FROM t
