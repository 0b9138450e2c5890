-- The sector's offer for each home that a customer lets and that is not on record.
WITH adverts AS (
    SELECT *, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact FROM property_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), offers (sector, offer) AS (
    VALUES ('insurer', 'home_insurance'), ('telecom', 'internet_tv'), ('energy', 'electricity_gas'),
           ('security', 'alarm'), ('bank', 'renovation_loan'), ('transport', 'travel_promotion')
)
SELECT customer_id, advert_id, sector, offer, a.city, price AS monthly_rent,
       coalesce(len(photos), 0)::INT AS photo_count
FROM crm_customers c
JOIN offers USING (sector)
JOIN adverts a ON contact = right(regexp_replace(c.phone, '[^0-9]', '', 'g'), 9)
WHERE operation = 'RENT' AND unit_type IN ('FLAT', 'HOUSE') AND length(contact) = 9
  AND NOT EXISTS (FROM unnest(known_assets) k (known) WHERE lower(trim(known, ' ')) = lower(trim(asset_ref, ' ')))
