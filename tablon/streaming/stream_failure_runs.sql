-- Each crawl's series of errors once all requests have arrived.
WITH islands AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY run_id, region ORDER BY page_no, request_id) AS island
    FROM (SELECT DISTINCT *, status IS NULL OR status >= 400 AS failed FROM request_log)
), counted AS (
    SELECT *, (count(*) FILTER (failed) OVER in_island)::INT AS failure_run
    FROM islands
    WINDOW in_island AS (PARTITION BY run_id, region, island ORDER BY page_no, request_id)
)
SELECT run_id, region, count(*) AS requests,
       last(failure_run ORDER BY page_no, request_id) AS current_run,
       max(failure_run) AS longest_run,
       min(page_no) FILTER (failure_run = 6) AS stop_page
FROM counted
GROUP BY ALL
