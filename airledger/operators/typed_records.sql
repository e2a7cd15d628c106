-- Staged records coerced to the readings schema, with the loader's reject status.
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
