-- The current adverts of customers for assets that are not on record.
WITH adverts AS (
    SELECT 'property' AS source, advert_id, unit_type AS kind, city, price, phone, asset_ref FROM property_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
    UNION ALL
    SELECT 'used', advert_id, category, city, price, phone, asset_ref FROM used_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), contacts AS (
    SELECT *, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact FROM adverts WHERE length(contact) = 9
)
SELECT customer_id, source, advert_id, kind, a.city, price
FROM crm_customers c JOIN contacts a ON contact = right(regexp_replace(c.phone, '[^0-9]', '', 'g'), 9)
WHERE NOT EXISTS (FROM unnest(known_assets) k (known) WHERE lower(trim(known, ' ')) = lower(trim(asset_ref, ' ')))
