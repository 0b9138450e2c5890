-- How well each run filled each result column.
WITH flags AS (
    SELECT DISTINCT line_id, run_id, coalesce(COLUMNS(* EXCLUDE (line_id, run_id, written_at)), '') IN ('', 'None')
    FROM listing_exports
), counts AS (
    SELECT run_id, column_name, count(*) AS lines, count(*) FILTER (is_missing) AS missing
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (line_id, run_id)) INTO NAME column_name VALUE is_missing)
    GROUP BY ALL
)
SELECT *, 100 * (lines - missing) / lines AS filled_pct,
       100 * sum(lines - missing) OVER same_column / sum(lines) OVER same_column AS overall_pct
FROM counts
WINDOW same_column AS (PARTITION BY column_name)
