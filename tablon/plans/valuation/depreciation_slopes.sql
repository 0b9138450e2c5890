-- What each model loses per year of age, by least squares.
WITH items AS (
    SELECT lower(trim(brand, ' ')) AS brand, lower(trim(model, ' ')) AS model, price,
           year(make_timestamp(epoch_us(seen_at))) - made_year AS age
    FROM used_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), fits AS (
    SELECT brand, model, count(*) AS adverts,
           CASE WHEN count(DISTINCT age) > 1 THEN regr_slope(price, age) END AS euros_per_year,
           CASE WHEN count(DISTINCT age) > 1 THEN regr_intercept(price, age) END AS price_when_new,
           CASE WHEN count(DISTINCT age) > 1 THEN exp(regr_slope(ln(price), age)) END AS yearly_retention
    FROM items
    WHERE brand <> '' AND model <> '' AND price > 0 AND age BETWEEN 0 AND 40
    GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(euros_per_year) <= 1e-6, 0, euros_per_year) AS euros_per_year,
    if(abs(price_when_new) <= 1e-6, 0, price_when_new) AS price_when_new,
    if(yearly_retention <= 1e-6, 0, yearly_retention) AS yearly_retention
)
FROM fits
