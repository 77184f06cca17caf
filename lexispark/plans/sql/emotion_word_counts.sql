-- Occurrences of the joy words of book 7.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
toks AS (SELECT unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM lines WHERE book_id = 7)
SELECT word, count(*) AS n FROM toks
WHERE word IN (SELECT word FROM lexicon_words WHERE lexicon = 'emotions' AND sentiment = 'joy')
GROUP BY word
