-- Each holiday let beside the five nearest of its kind within a kilometre, by measuring all distances.
WITH lines AS (
    SELECT id, room_type_category, rate_type,
           try_cast(regexp_extract(COLUMNS(['bedrooms', 'price']), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE),
           try_cast(replace(regexp_extract(COLUMNS('lat|lng'), '^-?[0-9]+([.,][0-9]+)?$'), ',', '.') AS DOUBLE)
    FROM listing_exports WHERE id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, line_id DESC) = 1
), located AS (
    FROM lines
    WHERE rate_type = 'nightly' AND price > 0 AND room_type_category NOT IN ('', 'None') AND bedrooms IS NOT NULL
      AND abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0)
), nearest AS (
    SELECT a.id, b.id AS other, b.price AS other_price,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(a.lat - b.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2
           ))))::INT AS metres
    FROM located a JOIN located b USING (room_type_category, bedrooms)
    WHERE a.id <> b.id AND metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY metres, other) <= 5
)
SELECT id, price,
       coalesce(list(other ORDER BY metres, other) FILTER (other IS NOT NULL), []) AS comparable_ids,
       max(metres) AS farthest_m,
       avg(other_price) AS estimate,
       price / estimate AS ratio
FROM located LEFT JOIN nearest USING (id)
GROUP BY id, price
