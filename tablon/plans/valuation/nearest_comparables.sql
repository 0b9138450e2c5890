-- Each advert valued from the five nearest of its kind within a kilometre, by measuring all distances.
WITH adverts AS (
    FROM property_adverts QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), located AS (
    SELECT advert_id, operation, unit_type, area_m2, lat, lng, price / area_m2 AS price_m2
    FROM adverts
    WHERE price > 0 AND area_m2 > 0 AND operation IS NOT NULL AND unit_type IS NOT NULL
      AND abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0)
), nearest AS (
    SELECT a.advert_id, b.advert_id AS other, b.price_m2 AS other_m2,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(a.lat - b.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2
           ))))::INT AS metres
    FROM located a JOIN located b USING (operation, unit_type)
    WHERE a.advert_id <> b.advert_id AND metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY a.advert_id ORDER BY metres, other) <= 5
)
SELECT advert_id,
       coalesce(list(other ORDER BY metres, other) FILTER (other IS NOT NULL), []) AS comparable_ids,
       max(metres) AS farthest_m,
       area_m2 * avg(other_m2) AS estimate
FROM located LEFT JOIN nearest USING (advert_id)
GROUP BY advert_id, area_m2
