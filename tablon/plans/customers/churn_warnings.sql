-- The assets on a customer's record that were advertised for sale in the last 30 days of the data.
WITH sales AS (
    SELECT asset_ref, phone, price, seen_at FROM property_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1 AND operation = 'BUY'
        AND (max(seen_at) OVER () AT TIME ZONE 'UTC')::DATE - (seen_at AT TIME ZONE 'UTC')::DATE <= 30
    UNION ALL
    SELECT asset_ref, phone, price, seen_at FROM used_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
        AND (max(seen_at) OVER () AT TIME ZONE 'UTC')::DATE - (seen_at AT TIME ZONE 'UTC')::DATE <= 30
), recorded AS (
    SELECT DISTINCT customer_id, sector, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact,
           lower(trim(unnest(known_assets), ' ')) AS asset
    FROM crm_customers
)
SELECT customer_id, sector, asset,
       count(*) AS adverts,
       min(price) FILTER (price > 0) AS price,
       max(seen_at) AS last_seen,
       count(*) FILTER (length(contact) = 9 AND contact = right(regexp_replace(phone, '[^0-9]', '', 'g'), 9)) > 0
           AS by_customer
FROM recorded JOIN sales ON asset = lower(trim(asset_ref, ' '))
WHERE asset <> ''
GROUP BY customer_id, sector, asset
