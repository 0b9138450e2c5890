-- Logged requests against landed responses, for the runs that store responses.
SELECT run_id,
       count(*) FILTER (logged AND landed) AS matched,
       count(*) FILTER (landed IS NULL) AS not_landed,
       count(*) FILTER (logged IS NULL) AS not_logged,
       count(*) FILTER (landed IS NULL AND status = 200) AS lost_pages
FROM (SELECT DISTINCT run_id, request_id, status, true AS logged FROM request_log)
FULL JOIN (SELECT DISTINCT run_id, request_id, true AS landed FROM search_responses) USING (run_id, request_id)
GROUP BY run_id
HAVING bool_or(landed)
