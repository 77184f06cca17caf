-- Summed speech counts of binary-lexicon terms with n >= 200, negatives negated.
WITH lex AS (SELECT DISTINCT word AS term, sentiment FROM lexicon_words WHERE lexicon = 'binary'),
s AS (SELECT sentiment, term, sum(count) AS n FROM speech_terms JOIN lex USING (term) GROUP BY ALL)
SELECT sentiment, term, n, CASE WHEN sentiment = 'negative' THEN -n ELSE n END AS contribution FROM s WHERE n >= 200
