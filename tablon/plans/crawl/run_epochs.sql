-- Requests, errors, places and the longest pause in each 8 hours of a run.
WITH numbered AS (
    SELECT *, floor((epoch_us(fetched_at) - epoch_us(started_at)) / 28800e6)::INT AS epoch_no
    FROM (SELECT DISTINCT * FROM request_log) JOIN crawl_runs USING (run_id)
), paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER in_epoch AS pause_us
    FROM numbered
    WINDOW in_epoch AS (PARTITION BY run_id, epoch_no ORDER BY fetched_at)
)
SELECT run_id, epoch_no, started_at + to_hours(8 * epoch_no) AS epoch_start,
       count(*) AS requests,
       count(*) FILTER (status IS NULL OR status >= 400) AS errors,
       count(DISTINCT region) AS places,
       max(pause_us) / 1e6 AS longest_pause_s
FROM paused
GROUP BY ALL
