-- The property adverts on the market per city and day.
WITH lives AS (
    SELECT last(city ORDER BY seen_at) AS city,
           make_timestamp(epoch_us(min(seen_at)))::DATE AS first_day,
           make_timestamp(epoch_us(max(seen_at)))::DATE AS last_day
    FROM property_adverts
    GROUP BY advert_id
)
SELECT city, day, count(*) AS active, count(*) FILTER (day = first_day) AS opened,
       count(*) FILTER (day = last_day) AS closed
FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM lives)
GROUP BY ALL
