-- The five terms that each establishment's reviews mention most.
WITH terms AS (
    SELECT establishment_id, review_id, unnest(regexp_extract_all(lower(text), '\pL+')) AS term
    FROM (SELECT DISTINCT * FROM reviews)
)
SELECT establishment_id,
       (row_number() OVER (PARTITION BY establishment_id ORDER BY count(*) DESC, term))::INT AS term_rank,
       term, count(*) AS mentions, count(DISTINCT review_id) AS reviews
FROM terms
WHERE length(term) >= 4
GROUP BY establishment_id, term
QUALIFY term_rank <= 5
