-- Reading keys stored more than once, with copies, distinct whole rows and values.
SELECT latitude, longitude, timezone('UTC', datetime) AS datetime, count(*) AS copies,
       count(DISTINCT (aqi, aqi_code, category)) AS distinct_rows,
       count(DISTINCT aqi) AS distinct_aqi, bool_or(aqi IS NULL) AS has_null_aqi
FROM hourly_readings
GROUP BY latitude, longitude, datetime
HAVING count(*) >= 2
