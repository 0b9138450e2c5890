-- Each city's ten landlords with the most rent who are no insurer's customers.
WITH adverts AS (
    SELECT *, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact FROM property_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), insured AS (
    SELECT right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact FROM crm_customers WHERE sector = 'insurer'
), landlords AS (
    SELECT city, sha256('demo:' || contact) AS contact_key, count(*) AS rentals,
           sum(price)::DECIMAL(22, 2) AS monthly_rent
    FROM adverts ANTI JOIN insured USING (contact)
    WHERE operation = 'RENT' AND price > 0 AND city IS NOT NULL AND length(contact) = 9
    GROUP BY ALL
)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY monthly_rent DESC, contact_key))::INT AS lead_rank,
       contact_key, rentals, monthly_rent
FROM landlords
QUALIFY lead_rank <= 10
