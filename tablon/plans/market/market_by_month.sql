-- Adverts published per city, operation and month, quiet months included.
WITH latest AS (
    FROM property_adverts QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
), busy AS (
    SELECT [city, operation] AS market, date_trunc('month', published_on)::DATE AS month, count(*) AS published,
           quantile_disc(price, 0.5) FILTER (price > 0) AS median_price
    FROM latest
    WHERE published_on IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT market, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM busy
    GROUP BY market
)
SELECT market[1] AS city, market[2] AS operation, month, coalesce(published, 0) AS adverts, median_price,
       adverts - lag(adverts) OVER by_month AS change,
       100 * change / nullif(lag(adverts) OVER by_month, 0) AS change_pct
FROM calendar LEFT JOIN busy USING (market, month)
WINDOW by_month AS (PARTITION BY market ORDER BY month)
