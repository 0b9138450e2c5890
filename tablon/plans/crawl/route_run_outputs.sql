-- The requests that each run files as results, not found and captcha.
WITH filed AS (
    SELECT DISTINCT request_id, run_id, make_timestamp(epoch_us(fetched_at)) AS fetched_utc,
           CASE status WHEN 200 THEN 'results' WHEN 404 THEN 'notfound' ELSE 'captcha' END AS kind
    FROM request_log
    WHERE status IS NULL OR status = 200 OR status >= 400
)
SELECT run_id, kind,
       'results/' || if(kind = 'results', '', kind || '/') || 'items'
           || coalesce(strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d_%H-%M-%S'), 'unknown') AS folder,
       count(*) AS requests,
       strftime(min(fetched_utc), '%Y-%m-%d %H:%M:%S') AS first_fetched,
       strftime(max(fetched_utc), '%Y-%m-%d %H:%M:%S') AS last_fetched
FROM filed LEFT JOIN crawl_runs USING (run_id)
GROUP BY ALL
