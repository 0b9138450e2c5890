-- The adverts that are tied together by a registry reference, or by type, area and position.
WITH RECURSIVE adverts AS (
    SELECT advert_id, portal, unit_type, area_m2, lat, lng, nullif(lower(trim(asset_ref, ' ')), '') AS asset
    FROM property_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), located AS (
    FROM adverts WHERE area_m2 > 0 AND abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0)
), links AS (
    SELECT a.advert_id, b.advert_id AS other FROM adverts a JOIN adverts b USING (asset)
    UNION
    SELECT a.advert_id, b.advert_id
    FROM located a JOIN located b USING (unit_type)
    WHERE abs(a.area_m2 - b.area_m2) <= 2
      AND 2 * 6371000 * asin(least(1, sqrt(
              sin(radians(a.lat - b.lat) / 2) ^ 2
              + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2
          ))) <= 30
), reached AS (
    SELECT advert_id, advert_id AS origin FROM adverts
    UNION
    SELECT other, origin FROM reached JOIN links USING (advert_id) WHERE origin < other
)
SELECT advert_id, group_id, count(*) OVER same AS group_adverts, count(DISTINCT portal) OVER same AS group_portals
FROM (SELECT advert_id, min(origin) AS group_id FROM reached GROUP BY ALL) JOIN adverts USING (advert_id)
WINDOW same AS (PARTITION BY group_id)
