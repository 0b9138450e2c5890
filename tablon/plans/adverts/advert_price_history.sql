-- The periods in which each advert asked one positive price.
WITH compared AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY advert_id ORDER BY seen_at) AS changed
    FROM (SELECT DISTINCT advert_id, seen_at, price FROM property_adverts WHERE price > 0)
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY advert_id ORDER BY seen_at))::INT AS version FROM compared
), periods AS (
    SELECT advert_id, version, price, min(seen_at) AS valid_from, count(*) AS sightings FROM numbered GROUP BY ALL
)
SELECT advert_id, version, price, valid_from, lead(valid_from) OVER history AS valid_to, sightings,
       100 * (price - lag(price) OVER history) / lag(price) OVER history AS change_pct
FROM periods
WINDOW history AS (PARTITION BY advert_id ORDER BY version)
