-- Consecutive errors within each crawl, and the cut at the sixth.
WITH islands AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY run_id, region ORDER BY page_no, request_id) AS island
    FROM (SELECT DISTINCT *, status IS NULL OR status >= 400 AS failed FROM request_log)
), counted AS (
    SELECT *, (count(*) FILTER (failed) OVER in_island)::INT AS failure_run
    FROM islands
    WINDOW in_island AS (PARTITION BY run_id, region, island ORDER BY page_no, request_id)
), cut AS (
    SELECT *, count(*) FILTER (failure_run > 5) OVER earlier = 0 AS kept
    FROM counted
    WINDOW earlier AS (
        PARTITION BY run_id, region ORDER BY page_no, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT request_id, run_id, region, page_no, failure_run, kept AND failure_run > 5 AS stops, kept
FROM cut
