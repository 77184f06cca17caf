-- The 10 most repeated raw review texts, ties kept, with their share of all rows.
WITH g AS (SELECT review_text, count(*) AS n_reviews FROM resto_reviews GROUP BY review_text)
SELECT review_text, n_reviews, n_reviews / (SELECT count(*) FROM resto_reviews) AS pct
FROM (SELECT *, rank() OVER (ORDER BY n_reviews DESC) AS rk FROM g) WHERE rk <= 10
