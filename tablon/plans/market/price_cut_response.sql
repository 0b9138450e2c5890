-- Views per day between sightings, by category and by how the price had moved since the advert's first.
WITH readings AS (
    SELECT DISTINCT advert_id, seen_at, category, price, view_count FROM used_adverts
    WHERE price > 0 AND view_count >= 0
), periods AS (
    SELECT advert_id, category, view_count,
           first(price) OVER history AS first_price,
           lag(price) OVER history AS asked,
           lag(view_count) OVER history AS previous,
           (epoch_us(seen_at) - epoch_us(lag(seen_at) OVER history)) / 86400e6 AS elapsed
    FROM readings
    WINDOW history AS (PARTITION BY advert_id ORDER BY seen_at)
)
SELECT category,
       CASE WHEN 10 * asked <= 9 * first_price THEN 'deep_cut' WHEN asked < first_price THEN 'cut'
            WHEN asked = first_price THEN 'unchanged' ELSE 'raised' END AS price_move,
       count(DISTINCT advert_id) AS adverts,
       sum(elapsed) AS days,
       sum(if(view_count >= previous, view_count - previous, view_count))::BIGINT AS views,
       views / days AS views_per_day
FROM periods
WHERE asked IS NOT NULL
GROUP BY category, price_move
