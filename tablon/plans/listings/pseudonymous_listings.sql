-- The latest line of each listing, with a salted hash for its owner.
WITH listings AS (
    SELECT nullif(nullif(COLUMNS(* EXCLUDE (line_id, run_id, written_at)), ''), 'None')
    FROM listing_exports WHERE id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, line_id DESC) = 1
)
SELECT id, sha256('demo:' || owner_id) AS owner_key, city, neighborhood, room_type_category, rate_type,
       try_cast(regexp_extract(COLUMNS(['bedrooms', 'price']), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
FROM listings
