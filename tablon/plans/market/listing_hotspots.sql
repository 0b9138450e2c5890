-- The connected sets of grid squares that hold at least five holiday lets each.
WITH RECURSIVE lines AS (
    SELECT try_cast(replace(regexp_extract(COLUMNS('lat|lng'), '^-?[0-9]+([.,][0-9]+)?$'), ',', '.') AS DECIMAL(33, 30))
    FROM listing_exports WHERE id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, line_id DESC) = 1
), dense AS (
    SELECT floor(lat * 200)::INT AS y, floor(lng * 200)::INT AS x, count(*) AS held
    FROM lines
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0)
    GROUP BY ALL
    HAVING held >= 5
), reached AS (
    SELECT y, x, held, [y, x] AS origin FROM dense
    UNION
    SELECT d.y, d.x, d.held, origin
    FROM reached r JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
)
SELECT first_square[1] AS cell_y, first_square[2] AS cell_x, count(*) AS squares, sum(held)::BIGINT AS listings
FROM (SELECT y, x, held, min(origin) AS first_square FROM reached GROUP BY ALL)
GROUP BY ALL
