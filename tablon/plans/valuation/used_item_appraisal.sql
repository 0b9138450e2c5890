-- Each used item beside the median price of the closest group with five priced adverts.
WITH items AS (
    SELECT advert_id, lower(trim(brand, ' ')) AS brand, lower(trim(model, ' ')) AS model, made_year,
           CASE WHEN price > 0 THEN price END AS price
    FROM used_adverts
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), appraised AS (
    SELECT advert_id, price,
           CASE WHEN made_year IS NOT NULL AND count(price) OVER same_year >= 5 THEN 'model_year'
                WHEN count(price) OVER same_model >= 5 THEN 'model'
                WHEN count(price) OVER same_brand >= 5 THEN 'brand' ELSE 'none' END AS basis,
           CASE basis WHEN 'model_year' THEN count(price) OVER same_year
                      WHEN 'model' THEN count(price) OVER same_model
                      WHEN 'brand' THEN count(price) OVER same_brand ELSE 0 END AS comparables,
           CASE basis WHEN 'model_year' THEN quantile_disc(price, 0.5) OVER same_year
                      WHEN 'model' THEN quantile_disc(price, 0.5) OVER same_model
                      WHEN 'brand' THEN quantile_disc(price, 0.5) OVER same_brand END AS appraisal
    FROM items
    WHERE brand <> '' AND model <> ''
    WINDOW same_year AS (PARTITION BY brand, model, made_year),
           same_model AS (PARTITION BY brand, model),
           same_brand AS (PARTITION BY brand)
)
SELECT advert_id, basis, comparables, appraisal, price / appraisal AS ratio FROM appraised
