-- Occurrences of each word or stand-alone punctuation/symbol character per story.
WITH f AS (SELECT story_id, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+|[\p{P}\p{S}]')) AS feature FROM wire_stories)
SELECT story_id, feature, count(*) AS n FROM f GROUP BY ALL
