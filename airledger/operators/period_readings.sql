-- Stored readings inside the default request period, both ends inclusive (UTC).
SELECT latitude, longitude, timezone('UTC', datetime) AS datetime, aqi, aqi_code, category
FROM hourly_readings
WHERE timezone('UTC', datetime) BETWEEN TIMESTAMP '2025-07-25 23:59:59' AND TIMESTAMP '2025-07-31 23:59:59'
