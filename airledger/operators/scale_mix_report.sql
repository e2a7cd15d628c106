-- Per place and UTC month: rows on the preferred index, other scales, and without a code.
SELECT latitude, longitude, strftime(timezone('UTC', datetime), '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE aqi_code = 'uAQI') AS preferred,
       count(*) FILTER (WHERE aqi_code IS NOT NULL AND aqi_code <> 'uAQI') AS other,
       count(*) FILTER (WHERE aqi_code IS NULL) AS no_code,
       coalesce(list_sort(list_distinct(list(aqi_code) FILTER (WHERE aqi_code IS NOT NULL))), []::VARCHAR[]) AS codes,
       count(DISTINCT aqi_code) > 1 AS mixed
FROM hourly_readings
GROUP BY latitude, longitude, strftime(timezone('UTC', datetime), '%Y-%m')
