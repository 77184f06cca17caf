-- Yearly share of the 6 commonest terms, zero-filled over every year present.
WITH dated AS (SELECT TRY_CAST(regexp_extract(document, '\d+') AS INTEGER) AS year, term, count FROM speech_terms),
d AS (SELECT * FROM dated WHERE year IS NOT NULL),
chosen AS (SELECT term FROM speech_terms GROUP BY term ORDER BY sum(count) DESC, term ASC LIMIT 6),
totals AS (SELECT year, sum(count) AS year_total FROM d GROUP BY year),
tc AS (SELECT year, term, sum(count) AS c FROM d WHERE term IN (SELECT term FROM chosen) GROUP BY ALL)
SELECT t.year, ch.term, coalesce(tc.c, 0)::DOUBLE AS count, t.year_total::DOUBLE AS year_total,
       coalesce(tc.c, 0) / t.year_total AS share
FROM totals t CROSS JOIN chosen ch LEFT JOIN tc ON tc.year = t.year AND tc.term = ch.term
