-- What each UTC month partition of the readings table holds.
SELECT strftime(timezone('UTC', datetime), '%Y-%m') AS month, count(*) AS row_count,
       count(*) FILTER (WHERE aqi IS NULL) AS null_aqi, count(DISTINCT (latitude, longitude)) AS places,
       timezone('UTC', min(datetime)) AS first_hour, timezone('UTC', max(datetime)) AS last_hour
FROM hourly_readings
GROUP BY strftime(timezone('UTC', datetime), '%Y-%m')
