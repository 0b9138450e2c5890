-- Each used item's first price beside those of its model and year in the 90 days before.
WITH firsts AS (
    SELECT advert_id, lower(trim(brand, ' ')) AS brand, lower(trim(model, ' ')) AS model, made_year, price,
           make_timestamp(epoch_us(seen_at))::DATE AS launch_day
    FROM used_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at) = 1
)
SELECT advert_id, launch_day, price,
       count(*) OVER market AS market_adverts,
       avg(price) OVER market AS market_price,
       price / market_price AS ratio
FROM firsts
WHERE brand <> '' AND model <> '' AND price > 0
WINDOW market AS (
    PARTITION BY brand, model, made_year ORDER BY launch_day
    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
