-- Each establishment's reviews, mean score and rank among its kind in its city.
WITH summaries AS (
    SELECT establishment_id,
           last(kind ORDER BY posted_at, review_id) AS kind,
           last(city ORDER BY posted_at, review_id) AS city,
           count(*) AS reviews,
           count(*) FILTER (score BETWEEN 1 AND 5) AS scored,
           avg(score) FILTER (score BETWEEN 1 AND 5) AS mean_score,
           count(*) FILTER (score IN (1, 2)) / nullif(scored, 0) AS negative_share
    FROM (SELECT DISTINCT * FROM reviews)
    GROUP BY establishment_id
)
SELECT *, CASE WHEN scored > 0 THEN rank() OVER peers END::INT AS peer_rank
FROM summaries
WINDOW peers AS (PARTITION BY kind, city ORDER BY mean_score DESC NULLS LAST)
