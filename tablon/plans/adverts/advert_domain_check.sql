-- Each portal's values in the two coded fields, checked against the code lists.
WITH fields AS (
    SELECT advert_id, seen_at, portal, 'operation' AS field, operation AS raw_value, ['BUY', 'RENT'] AS codes
    FROM property_adverts
    UNION
    SELECT advert_id, seen_at, portal, 'unit_type', unit_type,
           ['FLAT', 'HOUSE', 'LAND', 'PREMISES', 'STORAGE', 'GARAGE', 'NAVE', 'BUSINESS', 'OFFICE', 'BUILDING']
    FROM property_adverts
)
SELECT portal, field, raw_value,
       CASE WHEN raw_value IN codes THEN 'valid' WHEN tidied IN codes THEN 'fixable'
            WHEN coalesce(tidied, '') = '' THEN 'missing' ELSE 'unknown' END AS verdict,
       CASE WHEN tidied IN codes THEN tidied END AS code,
       count(*) AS sightings,
       count(DISTINCT advert_id) AS adverts
FROM (SELECT *, upper(trim(raw_value, ' ')) AS tidied FROM fields)
GROUP BY ALL
