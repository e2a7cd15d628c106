-- Month-end request windows of every run, this month and one month back (7 days).
SELECT run_id, CAST(o.month_offset AS INTEGER) AS month_offset,
       last_day(date_trunc('month', timezone('UTC', started_at)) - to_months(o.month_offset))
           + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND - INTERVAL 6 DAY AS start_time,
       last_day(date_trunc('month', timezone('UTC', started_at)) - to_months(o.month_offset))
           + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND AS end_time
FROM job_runs, (VALUES (0), (1)) o(month_offset)
