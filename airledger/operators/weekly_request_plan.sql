-- Requests of the latest weekly run: its rotation group's usable lines, the month-end
-- window, and the archive object name with coordinates as sent.
WITH run AS (
    SELECT timezone('UTC', started_at) AS now FROM job_runs WHERE run_kind = 'weekly'
    ORDER BY started_at DESC, run_id DESC LIMIT 1
), win AS (
    SELECT now, last_day(now) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND AS end_time FROM run
)
SELECT g.loc_idx, g.latitude, g.longitude, w.end_time - INTERVAL 6 DAY AS start_time, w.end_time,
       'raw_responses/' || strftime(w.end_time - INTERVAL 6 DAY, '%Y-%m-%dT%H-%M-%SZ') || '/'
           || CAST(g.latitude AS VARCHAR) || '_' || CAST(g.longitude AS VARCHAR) || '.json' AS object_name
FROM grid_points g, win w
WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL AND g.loc_idx % 4 = week(w.now) % 4
