-- The mean nightly price with and without each amenity, per room category.
WITH lines AS (
    SELECT room_type_category, rate_type, try_cast(regexp_extract(price, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price,
           list_transform(
               regexp_split_to_array(regexp_replace(preview_amenities, '^None$|[\[\]'']', '', 'g'), '[,·]'),
               lambda piece: lower(trim(piece, ' '))
           ) AS amenities
    FROM listing_exports WHERE id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, line_id DESC) = 1
), nightly AS (
    FROM lines WHERE rate_type = 'nightly' AND price > 0 AND room_type_category NOT IN ('', 'None')
), compared AS (
    SELECT room_type_category, amenity, price, coalesce(amenity IN amenities, false) AS has_it
    FROM (SELECT DISTINCT room_type_category, unnest(amenities) AS amenity FROM nightly)
    JOIN nightly USING (room_type_category)
    WHERE amenity <> ''
)
SELECT room_type_category, amenity, count(*) FILTER (has_it) AS listings,
       avg(price) FILTER (has_it) AS mean_with,
       avg(price) FILTER (NOT has_it) AS mean_without,
       mean_with / mean_without AS price_ratio
FROM compared
GROUP BY room_type_category, amenity
