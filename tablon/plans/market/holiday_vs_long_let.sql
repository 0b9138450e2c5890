-- The nights of holiday letting that earn a month's ordinary rent, by city and bedrooms.
WITH lines AS (
    SELECT city, room_type_category, rate_type,
           try_cast(regexp_extract(COLUMNS(['bedrooms', 'price']), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
    FROM listing_exports WHERE id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, line_id DESC) = 1
), nightly AS (
    SELECT lower(trim(city, ' ')) AS town, bedrooms, count(*) AS listings, quantile_disc(price, 0.5) AS nightly_price
    FROM lines
    WHERE room_type_category = 'entire_home' AND rate_type = 'nightly' AND price > 0 AND city <> 'None'
    GROUP BY ALL
), adverts AS (
    FROM property_adverts QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), monthly AS (
    SELECT lower(trim(city, ' ')) AS town, rooms, count(*) AS rentals, quantile_disc(price, 0.5) AS monthly_rent
    FROM adverts
    WHERE operation = 'RENT' AND unit_type IN ('FLAT', 'HOUSE') AND price > 0
    GROUP BY ALL
)
SELECT town AS city, rooms, listings, rentals, nightly_price, monthly_rent,
       monthly_rent / nightly_price AS break_even_nights
FROM nightly JOIN monthly USING (town)
WHERE bedrooms = rooms AND town <> ''
