-- Per weekly request: whole hours of its window, and those already past at the first attempt.
WITH w AS (
    SELECT request_id, min(run_id) AS run_id, min(attempted_at) AS first_at,
           strptime(arg_min(start_time, attempt) FILTER (WHERE start_time IS NOT NULL), '%Y-%m-%dT%H:%M:%SZ') AS s,
           strptime(arg_min(end_time, attempt) FILTER (WHERE end_time IS NOT NULL), '%Y-%m-%dT%H:%M:%SZ') AS e
    FROM lookup_attempts
    WHERE run_id IN (SELECT run_id FROM job_runs WHERE run_kind = 'weekly')
    GROUP BY request_id
), h AS (
    SELECT *, ceil(epoch_us(s) / 3600000000.0) AS lo, floor(epoch_us(e) / 3600000000.0) AS hi,
           ceil(epoch_us(first_at) / 3600000000.0) - 1 AS before
    FROM w
)
SELECT request_id, run_id, timezone('UTC', first_at) AS first_at,
       CAST(greatest(least(hi, before) - lo + 1, 0) AS INTEGER) AS past_hours,
       CAST(greatest(hi - lo + 1, 0) AS INTEGER) AS window_hours,
       greatest(least(hi, before) - lo + 1, 0) = 0 AS future
FROM h
