-- Per brand and month: the adverts seen, the new ones and the views that they gained.
WITH readings AS (
    SELECT DISTINCT advert_id, seen_at, brand, CASE WHEN view_count >= 0 THEN view_count END AS counter
    FROM used_adverts
), compared AS (
    SELECT *, row_number() OVER history = 1 AS is_first, lag(counter IGNORE NULLS) OVER history AS previous
    FROM readings
    WINDOW history AS (PARTITION BY advert_id ORDER BY seen_at)
)
SELECT lower(trim(brand, ' ')) AS brand, date_trunc('month', make_timestamp(epoch_us(seen_at)))::DATE AS month,
       count(DISTINCT advert_id) AS adverts,
       count(*) FILTER (is_first) AS new_adverts,
       coalesce(sum(if(counter >= previous, counter - previous, counter)), 0)::BIGINT AS views,
       views / adverts AS views_per_advert
FROM compared
GROUP BY 1, 2
