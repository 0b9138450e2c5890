-- Result lines with typed cells, and the names of the numeric cells that held no number.
WITH cells AS (
    SELECT DISTINCT line_id, run_id, written_at,
           nullif(nullif(COLUMNS(* EXCLUDE (line_id, run_id, written_at)), ''), 'None')
    FROM listing_exports
), numbers AS (
    SELECT line_id,
           try_cast(regexp_extract(person_capacity, '^-?[0-9]+$') AS INT) AS person_capacity,
           try_cast(regexp_extract(COLUMNS('rooms$|beds|price|factor'), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE),
           try_cast(replace(regexp_extract(COLUMNS('lat|lng'), '^-?[0-9]+([.,][0-9]+)?$'), ',', '.') AS DOUBLE)
    FROM cells
)
SELECT c.* REPLACE (
           n.person_capacity AS person_capacity, n.bedrooms AS bedrooms, n.beds AS beds, n.bathrooms AS bathrooms,
           n.price AS price, n.price_with_fee AS price_with_fee, n.weekly_factor AS weekly_factor,
           n.monthly_factor AS monthly_factor, n.lat AS lat, n.lng AS lng
       ),
       list_filter(
           ['bathrooms', 'bedrooms', 'beds', 'lat', 'lng', 'monthly_factor', 'person_capacity', 'price',
            'price_with_fee', 'weekly_factor'],
           lambda name: (to_json(c) ->> name) IS NOT NULL AND (to_json(n) ->> name) IS NULL
       ) AS bad_cells
FROM cells c JOIN numbers n USING (line_id)
