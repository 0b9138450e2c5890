-- A year's median rent as a percentage of the median sale price, both per square metre.
WITH adverts AS (
    FROM property_adverts QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
)
SELECT city, unit_type,
       count(*) FILTER (operation = 'BUY') AS sale_adverts,
       count(*) FILTER (operation = 'RENT') AS rent_adverts,
       quantile_disc(price / area_m2, 0.5) FILTER (operation = 'BUY') AS sale_m2,
       quantile_disc(price / area_m2, 0.5) FILTER (operation = 'RENT') AS rent_m2,
       1200 * rent_m2 / sale_m2 AS gross_yield_pct
FROM adverts
WHERE price > 0 AND area_m2 > 0 AND city IS NOT NULL AND unit_type IS NOT NULL AND operation IN ('BUY', 'RENT')
GROUP BY city, unit_type
