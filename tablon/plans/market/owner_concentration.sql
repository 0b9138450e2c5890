-- How each city's holiday lets are spread over their owners.
WITH listings AS (
    SELECT owner_id, nullif(nullif(city, ''), 'None') AS city
    FROM listing_exports WHERE id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, line_id DESC) = 1
), holdings AS (
    SELECT city, count(*) AS held,
           count(*) / sum(count(*)) OVER (PARTITION BY city) AS share,
           sum(count(*)) OVER (PARTITION BY owner_id) AS held_everywhere
    FROM listings
    WHERE owner_id NOT IN ('', 'None')
    GROUP BY city, owner_id
)
SELECT city, sum(held)::BIGINT AS listings, count(*) AS owners,
       sum(if(held_everywhere >= 2, held, 0)) / sum(held) AS multi_share,
       max(share) AS top_owner_share,
       sum(share * share) AS concentration
FROM holdings
GROUP BY city
