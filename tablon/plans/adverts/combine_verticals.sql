-- Adverts, holiday listings and reviews in one table.
SELECT 'property_adverts' AS source_table, advert_id::VARCHAR AS item_id, 'property' AS vertical,
       seen_at AS observed_at, unit_type AS category, city, price::DOUBLE AS price, area_m2, NULL::INT AS score
FROM property_adverts
QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
UNION ALL
SELECT 'used_adverts', advert_id::VARCHAR, vertical, seen_at, category, city, price::DOUBLE, NULL, NULL
FROM used_adverts
QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
UNION ALL
SELECT 'listing_exports', id, 'holiday_let', written_at,
       nullif(nullif(room_type_category, ''), 'None'), nullif(nullif(city, ''), 'None'),
       try_cast(regexp_extract(price, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE), NULL, NULL
FROM listing_exports WHERE id NOT IN ('', 'None')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, line_id DESC) = 1
UNION ALL
SELECT DISTINCT 'reviews', review_id::VARCHAR, 'review', posted_at, kind, city, NULL, NULL, score
FROM reviews
