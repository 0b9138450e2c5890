-- The mean cost of a night, a week and a month, per city and room category.
WITH lines AS (
    SELECT nullif(nullif(COLUMNS(['city', 'room_type_category', 'rate_type']), ''), 'None'),
           try_cast(regexp_extract(COLUMNS('price|factor'), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
    FROM listing_exports WHERE id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, line_id DESC) = 1
)
SELECT city, room_type_category, count(*) AS listings,
       avg(price) AS night_cost,
       avg(7 * price * if(weekly_factor > 0 AND weekly_factor <= 1, weekly_factor, 1)) AS week_cost,
       avg(30 * price * if(monthly_factor > 0 AND monthly_factor <= 1, monthly_factor, 1)) AS month_cost,
       avg(price_with_fee / price) FILTER (price_with_fee > 0) AS fee_ratio
FROM lines
WHERE rate_type = 'nightly' AND price > 0
GROUP BY ALL
