-- Per weekly run: requests, requests for places already holding 150 rows in the window,
-- and lines repeating a point of a lower line of the same plan.
WITH runs AS (
    SELECT run_id, timezone('UTC', started_at) AS now FROM job_runs WHERE run_kind = 'weekly'
), win AS (
    SELECT run_id, now, last_day(now) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND AS e FROM runs
), plan AS (
    SELECT w.run_id, w.e - INTERVAL 6 DAY AS s, w.e, g.loc_idx, g.latitude, g.longitude
    FROM win w JOIN grid_points g
      ON g.latitude IS NOT NULL AND g.longitude IS NOT NULL AND g.loc_idx % 4 = week(w.now) % 4
), counted AS (
    SELECT p.*, (SELECT count(*) FROM hourly_readings h
                 WHERE h.latitude = p.latitude AND h.longitude = p.longitude
                   AND timezone('UTC', h.datetime) BETWEEN p.s AND p.e) AS rows_in_window,
           row_number() OVER (PARTITION BY p.run_id, p.latitude, p.longitude ORDER BY p.loc_idx) AS nth
    FROM plan p
)
SELECT r.run_id, count(c.run_id) AS requests,
       count(*) FILTER (WHERE c.rows_in_window >= 150) AS covered,
       count(*) FILTER (WHERE c.nth > 1) AS repeated_lines
FROM runs r LEFT JOIN counted c USING (run_id)
GROUP BY r.run_id
