-- Size and sparsity of the speech matrix.
WITH cells AS (SELECT document, term, sum(count) AS n FROM speech_terms GROUP BY ALL HAVING sum(count) > 0)
SELECT count(DISTINCT document) AS documents, count(DISTINCT term) AS terms, count(*) AS cells,
       CASE WHEN count(*) > 0 THEN 1 - count(*) / (count(DISTINCT document)::DOUBLE * count(DISTINCT term)) END AS sparsity
FROM cells
