-- Each run's errors per UTC quarter hour, without the requests that landed more than a day late.
SELECT run_id,
       to_timestamp(900 * floor(epoch_us(fetched_at) / 900e6)) AS window_start,
       count(*) AS requests,
       count(*) FILTER (status IS NULL OR status >= 400) AS errors,
       100 * errors / requests AS error_pct,
       CASE WHEN errors * 10000 < requests THEN 1 WHEN errors * 2500 < requests THEN 2 ELSE 3 END AS tier
FROM (SELECT DISTINCT * FROM request_log)
WHERE landed_at <= fetched_at + INTERVAL 24 HOURS
GROUP BY run_id, window_start
