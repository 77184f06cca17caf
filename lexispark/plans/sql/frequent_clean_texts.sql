-- The 5 most repeated cleaned texts within valid and invalid rows, ties kept.
WITH c AS (SELECT regexp_replace(regexp_replace(lower(substring(review_text, 3, greatest(length(review_text) - 3, 0))), '\\n|[.,;]', ' ', 'g'), '[\p{P}\p{S}]+', '', 'g') AS cleaned FROM resto_reviews),
v AS (SELECT cleaned, (CASE WHEN contains(cleaned, 'recensie is momenteel in behandeling') THEN 0
            WHEN length(cleaned) < 2 THEN 0
            WHEN length(cleaned) = 2 AND NOT contains(cleaned, 'ok') THEN 0
            WHEN length(cleaned) = 3 AND NOT (contains(cleaned, 'top') OR contains(cleaned, 'wow') OR contains(cleaned, 'oke')) THEN 0
            ELSE 1 END)::INTEGER AS valid FROM c),
g AS (SELECT cleaned, valid, count(*) AS n_reviews FROM v GROUP BY ALL)
SELECT cleaned, valid, n_reviews FROM (SELECT *, rank() OVER (PARTITION BY valid ORDER BY n_reviews DESC) AS rk FROM g) WHERE rk <= 5
