-- Net binary sentiment per company and quarter, per word spoken.
WITH toks AS (SELECT company, quarter, unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM call_transcripts),
lex AS (SELECT word, max((sentiment = 'positive')::INT) AS pos, max((sentiment = 'negative')::INT) AS neg
        FROM lexicon_words WHERE lexicon = 'binary' GROUP BY word),
g AS (SELECT company, quarter, count(*) AS words, coalesce(sum(pos), 0)::BIGINT AS positive, coalesce(sum(neg), 0)::BIGINT AS negative
      FROM toks LEFT JOIN lex USING (word) GROUP BY company, quarter)
SELECT company, quarter, words, positive, negative, (positive - negative) / words AS net FROM g
