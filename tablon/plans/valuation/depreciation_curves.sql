-- Each model's median price at every age, against that at its youngest age.
WITH items AS (
    SELECT lower(trim(brand, ' ')) AS brand, lower(trim(model, ' ')) AS model, price,
           year(make_timestamp(epoch_us(seen_at))) - made_year AS age
    FROM used_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), medians AS (
    SELECT brand, model, age::INT AS age, count(*) AS adverts, quantile_disc(price, 0.5) AS median_price
    FROM items
    WHERE brand <> '' AND model <> '' AND price > 0 AND age BETWEEN 0 AND 40
    GROUP BY ALL
)
SELECT *, min(age) OVER same_model AS base_age, median_price / arg_min(median_price, age) OVER same_model AS retained
FROM medians
WINDOW same_model AS (PARTITION BY brand, model)
