-- Every scraped review row with cleaned text, validity flag and length.
WITH c AS (SELECT review_id, scraped_at, resto_id, regexp_replace(regexp_replace(lower(substring(review_text, 3, greatest(length(review_text) - 3, 0))), '\\n|[.,;]', ' ', 'g'), '[\p{P}\p{S}]+', '', 'g') AS cleaned FROM resto_reviews)
SELECT review_id, scraped_at, resto_id, cleaned, (CASE WHEN contains(cleaned, 'recensie is momenteel in behandeling') THEN 0
            WHEN length(cleaned) < 2 THEN 0
            WHEN length(cleaned) = 2 AND NOT contains(cleaned, 'ok') THEN 0
            WHEN length(cleaned) = 3 AND NOT (contains(cleaned, 'top') OR contains(cleaned, 'wow') OR contains(cleaned, 'oke')) THEN 0
            ELSE 1 END)::INTEGER AS valid, length(cleaned)::INTEGER AS length FROM c
