-- Rows the ordered insert-only merge inserts: ok records whose key is not stored, from
-- the first batch holding the key; repeats within that batch are all inserted.
WITH typed AS (
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(datetime,
                '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                THEN try_cast(datetime AS TIMESTAMPTZ) END AS ts,
           try_cast(trim(aqi) AS DOUBLE) AS d0
    FROM reading_batches
), numbers AS (
    SELECT *, CASE WHEN isfinite(d0) AND abs(d0) < 9.2e18 THEN d0 END AS d FROM parsed
)
SELECT batch_id, latitude, longitude, timezone('UTC', ts) AS datetime,
       CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS aqi, aqi_code, category,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_key'
            WHEN ts IS NULL THEN 'bad_datetime'
            WHEN d IS NOT NULL AND d <> floor(d) THEN 'fractional_aqi'
            ELSE 'ok' END AS status
FROM numbers
), fresh AS (
    SELECT t.* FROM typed t
    WHERE t.status = 'ok' AND NOT EXISTS (
        SELECT 1 FROM hourly_readings h
        WHERE h.latitude = t.latitude AND h.longitude = t.longitude AND timezone('UTC', h.datetime) = t.datetime)
), first AS (
    SELECT latitude, longitude, datetime, min(batch_id) AS first_batch FROM fresh GROUP BY ALL
)
SELECT f.batch_id, f.latitude, f.longitude, f.datetime, f.aqi, f.aqi_code, f.category
FROM fresh f JOIN first USING (latitude, longitude, datetime)
WHERE f.batch_id = first.first_batch
