-- Per run with lookups: requests by outcome, attempts, retries and throttled attempts.
WITH outcomes AS (
    SELECT request_id, arg_min(run_id, attempt) AS run_id,
           CASE WHEN arg_max(status, attempt) = 200 THEN 'fetched'
                WHEN bool_and(status IN (429, 503, 504)) THEN 'exhausted'
                ELSE 'refused' END AS outcome
    FROM lookup_attempts GROUP BY request_id
), per_run AS (
    SELECT run_id, count(*) AS requests,
           count(*) FILTER (WHERE outcome = 'fetched') AS fetched,
           count(*) FILTER (WHERE outcome = 'exhausted') AS exhausted,
           count(*) FILTER (WHERE outcome = 'refused') AS refused
    FROM outcomes GROUP BY run_id
), load AS (
    SELECT run_id, count(*) AS attempts, count(*) FILTER (WHERE status = 429) AS throttled
    FROM lookup_attempts GROUP BY run_id
)
SELECT r.run_id, r.run_kind, timezone('UTC', r.started_at) AS started_at, p.requests, p.fetched, p.exhausted,
       p.refused, l.attempts, l.attempts - p.requests AS retries, l.throttled
FROM job_runs r JOIN per_run p USING (run_id) JOIN load l USING (run_id)
