-- Each advertiser's current adverts: number, variety, prices and active period.
WITH adverts AS (
    SELECT *, true AS is_property FROM property_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
    UNION ALL BY NAME
    SELECT *, false AS is_property FROM used_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
)
SELECT advertiser_id,
       count(*) FILTER (is_property) AS property_adverts,
       count(*) FILTER (NOT is_property) AS used_adverts,
       count(DISTINCT unit_type) + count(DISTINCT category) AS kinds,
       count(DISTINCT city) AS cities,
       count(DISTINCT portal) AS portals,
       min(price) FILTER (price > 0) AS min_price,
       max(price) FILTER (price > 0) AS max_price,
       avg(price) FILTER (price > 0) AS mean_price,
       min(published_on) AS first_published,
       max(seen_at) AS last_seen
FROM adverts
WHERE advertiser_id IS NOT NULL
GROUP BY advertiser_id
