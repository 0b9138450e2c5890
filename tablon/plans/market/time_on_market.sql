-- The Kaplan-Meier estimate of how long used items stay advertised, per category.
WITH sightings AS (
    SELECT *, make_timestamp(epoch_us(seen_at))::DATE AS day FROM used_adverts
), lives AS (
    SELECT last(category ORDER BY seen_at) AS category, (max(day) - min(day))::INT AS days,
           (SELECT max(day) FROM sightings) - max(day) > 30 AS has_ended
    FROM sightings
    GROUP BY advert_id
), durations AS (
    SELECT category, days, (sum(count(*)) OVER (PARTITION BY category ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS running
    FROM lives
    GROUP BY category, days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY days) AS survival FROM durations
