-- The table of current property adverts once all sightings have arrived.
SELECT advert_id,
       min(seen_at) OVER history AS first_seen,
       seen_at AS last_seen,
       first(price) OVER history AS first_price,
       portal, operation, unit_type, city, area_m2, price
FROM property_adverts
WINDOW history AS (PARTITION BY advert_id ORDER BY seen_at)
QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
