-- Transport customers who live in one city and advertise a home in another.
WITH adverts AS (
    SELECT *, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact FROM property_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
)
SELECT nullif(lower(trim(c.city, ' ')), '') AS home_city,
       nullif(lower(trim(a.city, ' ')), '') AS asset_city,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT advert_id) AS adverts
FROM crm_customers c JOIN adverts a ON contact = right(regexp_replace(c.phone, '[^0-9]', '', 'g'), 9)
WHERE sector = 'transport' AND unit_type IN ('FLAT', 'HOUSE') AND length(contact) = 9 AND home_city <> asset_city
GROUP BY ALL
