-- Each advert beside the quartiles of price per square metre in its market.
WITH adverts AS (
    SELECT *, price / area_m2 AS price_m2 FROM property_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
)
SELECT advert_id, price_m2,
       count(*) OVER market AS comparables,
       quantile_disc(price_m2, 0.25) OVER market AS q1_m2,
       quantile_disc(price_m2, 0.5) OVER market AS median_m2,
       quantile_disc(price_m2, 0.75) OVER market AS q3_m2,
       median_m2 * area_m2 AS estimate,
       price_m2 / median_m2 AS ratio
FROM adverts
WHERE price > 0 AND area_m2 > 0 AND city IS NOT NULL AND operation IS NOT NULL AND unit_type IS NOT NULL
WINDOW market AS (PARTITION BY city, operation, unit_type)
