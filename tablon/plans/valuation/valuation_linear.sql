-- The least-squares line of price on area in each market.
WITH adverts AS (
    FROM property_adverts QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), fits AS (
    SELECT city, operation, unit_type, count(*) AS adverts,
           CASE WHEN count(DISTINCT area_m2) > 1 THEN regr_slope(price, area_m2) END AS slope,
           CASE WHEN count(DISTINCT area_m2) > 1 THEN regr_intercept(price, area_m2) END AS intercept,
           CASE WHEN count(DISTINCT area_m2) > 1 AND count(DISTINCT price) > 1 THEN corr(price, area_m2) ^ 2 END AS r2
    FROM adverts
    WHERE price > 0 AND area_m2 > 0 AND city IS NOT NULL AND operation IS NOT NULL AND unit_type IS NOT NULL
    GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(slope) <= 1e-6, 0, slope) AS slope,
    if(abs(intercept) <= 1e-6, 0, intercept) AS intercept,
    if(r2 <= 1e-6, 0, r2) AS r2
)
FROM fits
