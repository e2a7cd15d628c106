-- One outcome per lookup request under the retry policy.
SELECT request_id,
       arg_min(run_id, attempt) AS run_id, arg_min(latitude, attempt) AS latitude,
       arg_min(longitude, attempt) AS longitude, arg_min(start_time, attempt) AS start_time,
       arg_min(end_time, attempt) AS end_time, CAST(count(*) AS INTEGER) AS attempts,
       arg_max(status, attempt) AS final_status,
       CASE WHEN arg_max(status, attempt) = 200 THEN 'fetched'
            WHEN bool_and(status IN (429, 503, 504)) THEN 'exhausted'
            ELSE 'refused' END AS outcome,
       timezone('UTC', max(attempted_at)) AS last_attempted_at
FROM lookup_attempts
GROUP BY request_id
