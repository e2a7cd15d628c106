-- Per weekly run: ISO week of its start, the rotation group it serves and that group's lines.
WITH sizes AS (
    SELECT loc_idx % 4 AS grp, count(*) AS lines,
           count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS usable
    FROM grid_points GROUP BY loc_idx % 4
), weekly AS (
    SELECT run_id, timezone('UTC', started_at) AS started_at,
           CAST(week(timezone('UTC', started_at)) AS INTEGER) AS iso_week
    FROM job_runs WHERE run_kind = 'weekly'
)
SELECT w.run_id, w.started_at, w.iso_week, CAST(w.iso_week % 4 AS INTEGER) AS grp,
       coalesce(s.lines, 0) AS lines, coalesce(s.usable, 0) AS usable
FROM weekly w LEFT JOIN sizes s ON s.grp = w.iso_week % 4
