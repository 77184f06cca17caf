-- tf-idf of every (document, term) after adding repeated cells and dropping sums of 0 or less.
WITH cells AS (SELECT document, term, sum(count) AS n FROM speech_terms GROUP BY ALL HAVING sum(count) > 0),
w AS (SELECT document, term, n, n / sum(n) OVER (PARTITION BY document) AS tf,
             ln((SELECT count(DISTINCT document) FROM cells) / count(*) OVER (PARTITION BY term)) AS idf FROM cells)
SELECT document, term, n, tf, idf, tf * idf AS tf_idf FROM w
