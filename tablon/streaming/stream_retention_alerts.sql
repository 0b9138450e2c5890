-- Per customer and used advert, the first sighting with their phone and an asset that is not on record.
WITH sightings AS (
    SELECT *, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact FROM used_adverts WHERE length(contact) = 9
)
SELECT customer_id, advert_id, seen_at AS alerted_at, sector, vertical, price
FROM crm_customers c JOIN sightings ON contact = right(regexp_replace(c.phone, '[^0-9]', '', 'g'), 9)
WHERE NOT EXISTS (FROM unnest(known_assets) k (known) WHERE lower(trim(known, ' ')) = lower(trim(asset_ref, ' ')))
QUALIFY row_number() OVER (PARTITION BY customer_id, advert_id ORDER BY seen_at) = 1
