-- Per kind, the twenty terms that are most typical of bad reviews.
WITH rated AS (
    SELECT kind, text, score <= 2 AS bad,
           count(*) FILTER (score <= 2) OVER (PARTITION BY kind) AS all_bad,
           count(*) FILTER (score >= 4) OVER (PARTITION BY kind) AS all_good
    FROM (SELECT DISTINCT * FROM reviews)
    WHERE score IN (1, 2, 4, 5)
), counts AS (
    SELECT kind, term, all_bad, all_good,
           count(*) FILTER (bad) AS bad_reviews, count(*) FILTER (NOT bad) AS good_reviews
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(text), '\pL+'))) AS term FROM rated)
    WHERE length(term) >= 4
    GROUP BY ALL
)
SELECT kind, (row_number() OVER by_lift)::INT AS term_rank, term, bad_reviews, good_reviews,
       ((bad_reviews + 1) / (all_bad + 2)) / ((good_reviews + 1) / (all_good + 2)) AS lift
FROM counts
WHERE bad_reviews >= 3
WINDOW by_lift AS (PARTITION BY kind ORDER BY (bad_reviews + 1) / (good_reviews + 1) DESC, term)
QUALIFY term_rank <= 20
