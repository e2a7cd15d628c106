-- Rows per exact place, UTC month and non-null index value.
SELECT latitude, longitude, strftime(timezone('UTC', datetime), '%Y-%m') AS month, aqi,
       count(*) AS readings
FROM hourly_readings
WHERE aqi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude, strftime(timezone('UTC', datetime), '%Y-%m'), aqi
