-- Lines typed in the latest scrape of every review, blank ones left out.
WITH latest AS (SELECT review_id, arg_max(review_text, scraped_at) AS t FROM (SELECT review_id, scraped_at, coalesce(review_text, '') AS review_text FROM resto_reviews) GROUP BY review_id),
p AS (SELECT review_id, list_filter(string_split(lower(substring(t, 3, greatest(length(t) - 3, 0))), '\n'), lambda x: NOT regexp_full_match(x, '\s*')) AS pieces FROM latest)
SELECT review_id, unnest(range(1, len(pieces) + 1))::INTEGER AS line_pos, unnest(pieces) AS line FROM p
