-- One row per object name: newest generation and its fetch time, versions, first fetch.
SELECT object_name, max(generation) AS generation, timezone('UTC', arg_max(fetched_at, generation)) AS fetched_at,
       count(*) AS versions, timezone('UTC', min(fetched_at)) AS first_fetched_at
FROM raw_responses
GROUP BY object_name
