-- Advertised incomes that are not declared, or declared more than 10% apart.
WITH adverts AS (
    SELECT phone, published_on, 'RENT' AS income_kind, 12 * price::DECIMAL(24, 2) AS income FROM property_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1 AND operation = 'RENT'
    UNION ALL
    SELECT phone, published_on, 'SALE', price FROM used_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), offered AS (
    SELECT right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact, year(published_on)::INT AS tax_year,
           income_kind, sum(income)::DECIMAL(24, 2) AS advertised
    FROM adverts
    WHERE income > 0 AND published_on IS NOT NULL AND length(contact) = 9
    GROUP BY ALL
), in_force AS (
    FROM tax_declarations
    QUALIFY row_number() OVER (
        PARTITION BY taxpayer_id, tax_year, income_kind ORDER BY filed_at DESC, declaration_id DESC
    ) = 1
), filed AS (
    SELECT right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact, tax_year, income_kind,
           sum(amount)::DECIMAL(24, 2) AS declared
    FROM in_force
    GROUP BY ALL
)
SELECT sha256('demo:' || contact) AS contact_key, tax_year, income_kind, advertised, declared,
       CASE WHEN declared IS NULL THEN 'undeclared' WHEN declared < advertised THEN 'under' ELSE 'over' END AS finding
FROM offered LEFT JOIN filed USING (contact, tax_year, income_kind)
WHERE declared IS NULL OR 10 * abs(declared - advertised) > advertised
