-- Every fetched request with the archive object its point and period name, and its versions.
WITH requests AS (
    SELECT request_id,
           arg_min(latitude, attempt) FILTER (WHERE latitude IS NOT NULL) AS latitude,
           arg_min(longitude, attempt) FILTER (WHERE longitude IS NOT NULL) AS longitude,
           arg_min(start_time, attempt) FILTER (WHERE start_time IS NOT NULL) AS start_time
    FROM lookup_attempts
    GROUP BY request_id
    HAVING arg_max(status, attempt) = 200
), named AS (
    SELECT request_id, 'raw_responses/' || replace(start_time, ':', '-') || '/' || CAST(latitude AS VARCHAR)
           || '_' || CAST(longitude AS VARCHAR) || '.json' AS object_name
    FROM requests
), versions AS (
    SELECT object_name, count(*) AS versions FROM raw_responses GROUP BY object_name
)
SELECT n.request_id, n.object_name, coalesce(v.versions, 0) AS versions, coalesce(v.versions, 0) > 0 AS found
FROM named n LEFT JOIN versions v USING (object_name)
