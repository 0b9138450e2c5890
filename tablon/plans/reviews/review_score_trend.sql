-- Each establishment's monthly score beside that of the three months before.
WITH months AS (
    SELECT establishment_id, date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS month,
           count(*) AS posted, sum(score) AS points
    FROM (SELECT DISTINCT * FROM reviews)
    WHERE score BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT m.establishment_id, m.month, m.posted AS reviews, m.points / m.posted AS mean_score,
       coalesce(sum(p.posted), 0)::BIGINT AS prior_reviews, sum(p.points) / sum(p.posted) AS prior_mean
FROM months m
LEFT JOIN months p ON p.establishment_id = m.establishment_id AND date_diff('month', p.month, m.month) BETWEEN 1 AND 3
GROUP BY ALL
