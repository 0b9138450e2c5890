-- Holiday lets and their median nightly price per hundredth of a degree.
WITH lines AS (
    SELECT room_type_category, rate_type, try_cast(regexp_extract(price, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price,
           try_cast(replace(regexp_extract(COLUMNS('lat|lng'), '^-?[0-9]+([.,][0-9]+)?$'), ',', '.') AS DECIMAL(33, 30))
    FROM listing_exports WHERE id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, line_id DESC) = 1
)
SELECT floor(lat * 100)::INT AS cell_y, floor(lng * 100)::INT AS cell_x,
       count(*) AS listings,
       count(*) FILTER (room_type_category = 'entire_home') AS entire_homes,
       quantile_disc(price, 0.5) FILTER (rate_type = 'nightly' AND price > 0) AS median_price
FROM lines
WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0)
GROUP BY ALL
