-- Property figures with subtotals by operation, unit type and city.
WITH latest AS (
    FROM property_adverts QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
)
SELECT (grouping(operation) + grouping(unit_type) + grouping(city))::INT AS level, operation, unit_type, city,
       count(*) AS adverts,
       count(DISTINCT advertiser_id) AS advertisers,
       count(*) FILTER (price > 0) AS priced,
       (sum(price) FILTER (price > 0))::DECIMAL(22, 2) AS total_price,
       avg(price) FILTER (price > 0) AS mean_price
FROM latest
GROUP BY ROLLUP (operation, unit_type, city)
