-- Each region's error percentage and tier over all runs.
SELECT region,
       count(DISTINCT run_id) AS runs,
       count(*) AS requests,
       count(*) FILTER (failed) AS errors,
       100 * errors / requests AS error_pct,
       CASE WHEN errors * 10000 < requests THEN 1 WHEN errors * 2500 < requests THEN 2 ELSE 3 END AS tier,
       max(fetched_at) FILTER (failed) AS last_error_at
FROM (SELECT DISTINCT *, status IS NULL OR status >= 400 AS failed FROM request_log)
GROUP BY region
