-- Calls of 2019-03-01..2021-04-01 with 25..5400 words (exported count, else counted words).
WITH c AS (
  SELECT call_id,
         CASE WHEN regexp_matches(call_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(call_date AS DATE) END AS call_date,
         speaker, company,
         coalesce(wc::BIGINT, len(regexp_extract_all(lower(coalesce(aggregated_text, '')), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+'))::BIGINT) AS words
  FROM call_transcripts)
SELECT * FROM c WHERE call_date BETWEEN DATE '2019-03-01' AND DATE '2021-04-01' AND words BETWEEN 25 AND 5400
