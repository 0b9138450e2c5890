-- The landlords and second-hand sellers whose phone no customer has.
WITH adverts AS (
    SELECT phone, seen_at, 'rental' AS kind FROM property_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1 AND operation = 'RENT'
    UNION ALL
    SELECT phone, seen_at, if(vertical = 'vehicle', 'vehicle', 'goods') FROM used_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), contacts AS (
    SELECT *, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact FROM adverts WHERE length(contact) = 9
)
SELECT sha256('demo:' || contact) AS contact_key,
       count(*) FILTER (kind = 'rental') AS rentals,
       count(*) FILTER (kind = 'vehicle') AS vehicles,
       count(*) FILTER (kind = 'goods') AS goods,
       max(seen_at) AS last_seen
FROM contacts ANTI JOIN crm_customers c ON contact = right(regexp_replace(c.phone, '[^0-9]', '', 'g'), 9)
GROUP BY contact
