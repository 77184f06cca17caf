-- The non-zero cells that the matrix holds: repeated cells added, sums of 0 or less dropped.
SELECT document, term, sum(count) AS count FROM speech_terms GROUP BY ALL HAVING sum(count) > 0
