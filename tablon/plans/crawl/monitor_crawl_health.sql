-- Errors per quarter hour from each run's start, with running totals, their tier and its rises.
WITH windows AS (
    SELECT run_id,
           started_at + to_minutes(15 * floor((epoch_us(fetched_at) - epoch_us(started_at)) / 900e6)::BIGINT)
               AS window_start,
           count(*) AS requests,
           count(*) FILTER (status IS NULL OR status >= 400) AS errors
    FROM (SELECT DISTINCT * FROM request_log) JOIN crawl_runs USING (run_id)
    GROUP BY ALL
), running AS (
    SELECT *, 100 * errors / requests AS error_pct,
           (sum(requests) OVER so_far)::BIGINT AS cum_requests,
           (sum(errors) OVER so_far)::BIGINT AS cum_errors
    FROM windows
    WINDOW so_far AS (PARTITION BY run_id ORDER BY window_start)
), rated AS (
    SELECT *, 100 * cum_errors / cum_requests AS cum_error_pct,
           CASE WHEN cum_errors * 10000 < cum_requests THEN 1
                WHEN cum_errors * 2500 < cum_requests THEN 2 ELSE 3 END AS tier
    FROM running
)
SELECT *, tier > lag(tier, 1, 3) OVER (PARTITION BY run_id ORDER BY window_start) AS tier_rise
FROM rated
