-- A request for each page of each place, up to the total that was announced last.
WITH totals AS (
    SELECT region, total_items FROM request_log
    WHERE status = 200 AND total_items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY fetched_at DESC, request_id DESC) = 1
), planned AS (
    SELECT line_no,
           regexp_replace(region, '[\t-\r\x1c-\x1f\x{85}\pZ]', '%2C%20', 'g') AS separated,
           unnest(range(0, greatest(total_items, 1), 50))::INT AS item_offset
    FROM (SELECT line_no, regexp_replace(line, '[\r\n]', '', 'g') AS region FROM places)
    LEFT JOIN totals USING (region)
)
SELECT line_no, item_offset // 50 + 1 AS page_no, item_offset,
       translate(replace(separated, 'ñ', '%C3%B1'), 'áéíóú', 'aeiou') AS slug,
       'https://portal.example/api/search?query=' || slug || '&items_per_grid=50&items_offset=' || item_offset AS url
FROM planned
