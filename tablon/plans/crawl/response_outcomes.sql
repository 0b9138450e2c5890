-- Requests per portal and status, with what the status means.
SELECT portal, status,
       CASE WHEN status = 200 THEN 'rows' WHEN status < 400 THEN 'empty' ELSE 'error' END AS outcome,
       coalesce(status BETWEEN 400 AND 417 AND status <> 404 OR status IN (500, 501, 503, 504, 505), false) AS handled,
       count(*) AS requests,
       count(DISTINCT run_id) AS runs,
       count(*) / sum(count(*)) OVER (PARTITION BY portal) AS share
FROM (SELECT DISTINCT * FROM request_log) LEFT JOIN crawl_runs USING (run_id)
GROUP BY portal, status
