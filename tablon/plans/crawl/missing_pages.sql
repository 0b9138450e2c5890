-- The planned pages of each crawl that never got status 200.
WITH totals AS (
    SELECT run_id, region, max(total_items) FILTER (status = 200) AS total FROM request_log GROUP BY ALL
), planned AS (
    SELECT run_id, region, unnest(range(0, greatest(total, 1), 50))::INT AS item_offset FROM totals
), tried AS (
    SELECT run_id, region, item_offset,
           count(request_id) AS attempts,
           last(status ORDER BY fetched_at, request_id) AS last_status,
           count(*) FILTER (status = 200) > 0 AS answered
    FROM planned LEFT JOIN (SELECT DISTINCT * FROM request_log) USING (run_id, region, item_offset)
    GROUP BY ALL
)
SELECT * EXCLUDE (answered), count(*) OVER crawl AS planned_pages, avg(answered::INT) OVER crawl AS coverage
FROM tried
WINDOW crawl AS (PARTITION BY run_id, region)
QUALIFY NOT answered
