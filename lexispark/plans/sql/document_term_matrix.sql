-- One sparse row per document; term and document indexes in code point order.
WITH cells AS (SELECT document, term, sum(count) AS n FROM speech_terms GROUP BY ALL HAVING sum(count) > 0),
v AS (SELECT term, (row_number() OVER (ORDER BY term COLLATE "C") - 1)::INTEGER AS idx FROM (SELECT DISTINCT term FROM cells)),
d AS (SELECT document, (row_number() OVER (ORDER BY document COLLATE "C") - 1)::INTEGER AS doc_index FROM (SELECT DISTINCT document FROM cells))
SELECT c.document, d.doc_index, (SELECT count(*) FROM v)::INTEGER AS size,
       list(v.idx ORDER BY v.idx) AS indices, list(c.n::DOUBLE ORDER BY v.idx) AS "values"
FROM cells c JOIN v USING (term) JOIN d USING (document)
GROUP BY c.document, d.doc_index
