-- Terms of kept cells with their 0-based index in code point order and their document count.
WITH cells AS (SELECT document, term, sum(count) AS n FROM speech_terms GROUP BY ALL HAVING sum(count) > 0)
SELECT term, (row_number() OVER (ORDER BY term COLLATE "C") - 1)::INTEGER AS index, count(*) AS documents
FROM cells GROUP BY term
