-- Per review, its row with the greatest scraped_at, every raw column as given.
SELECT review_id, resto_id, review_text, review_date, waiting_time_score, value_for_price_score, noise_level_score,
       score_food, score_service, score_decor, review_score_overall, score_total, scraped_at
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY scraped_at DESC) AS rk FROM resto_reviews) WHERE rk = 1
