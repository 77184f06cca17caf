-- Restaurants by median overall score, over current valid reviews.
WITH latest AS (SELECT unnest(arg_max(r, r.scraped_at)) FROM resto_reviews r GROUP BY r.review_id),
c AS (SELECT *, regexp_replace(regexp_replace(lower(substring(review_text, 3, greatest(length(review_text) - 3, 0))), '\\n|[.,;]', ' ', 'g'), '[\p{P}\p{S}]+', '', 'g') AS cleaned FROM latest),
v AS (SELECT *, (CASE WHEN contains(cleaned, 'recensie is momenteel in behandeling') THEN 0
            WHEN length(cleaned) < 2 THEN 0
            WHEN length(cleaned) = 2 AND NOT contains(cleaned, 'ok') THEN 0
            WHEN length(cleaned) = 3 AND NOT (contains(cleaned, 'top') OR contains(cleaned, 'wow') OR contains(cleaned, 'oke')) THEN 0
            ELSE 1 END)::INTEGER AS valid FROM c),
d AS (SELECT *, trim(review_date) AS rd FROM v WHERE valid = 1),
p AS (SELECT *,
  CASE WHEN regexp_matches(rd, '^\d{1,2}[-/]\d{1,2}[-/]\d{4}$') THEN
         try_strptime(regexp_extract(rd, '(\d{4})$', 1) || '-' || regexp_extract(rd, '^\d{1,2}[-/](\d{1,2})[-/]', 1) || '-' || regexp_extract(rd, '^(\d{1,2})', 1), '%Y-%m-%d')::DATE
       WHEN regexp_matches(rd, '^\d{1,2} [a-z]{3} \d{4}$') AND list_position(['jan','feb','mrt','apr','mei','jun','jul','aug','sep','okt','nov','dec'], regexp_extract(rd, ' ([a-z]{3}) ', 1)) IS NOT NULL THEN
         try_strptime(regexp_extract(rd, '(\d{4})$', 1) || '-' || list_position(['jan','feb','mrt','apr','mei','jun','jul','aug','sep','okt','nov','dec'], regexp_extract(rd, ' ([a-z]{3}) ', 1))::VARCHAR || '-' || regexp_extract(rd, '^(\d{1,2})', 1), '%Y-%m-%d')::DATE
  END AS review_day FROM d),
prep AS (SELECT resto_id::VARCHAR || '_' || review_id::VARCHAR AS resto_review_id, review_id, resto_id, cleaned, length(cleaned)::INTEGER AS length,
  review_day, strftime(review_day, '%Y%m') AS yearmonth,
  (CASE waiting_time_score WHEN 'Kort' THEN 1 WHEN 'Redelijk' THEN 2 WHEN 'Kan beter' THEN 3 WHEN 'Hoog tempo' THEN 4 WHEN 'Lang' THEN 5 ELSE 0 END)::INTEGER AS waiting,
  (CASE value_for_price_score WHEN 'Erg gunstig' THEN 1 WHEN 'Gunstig' THEN 2 WHEN 'Kan beter' THEN 3 WHEN 'Precies goed' THEN 4 WHEN 'Redelijk' THEN 5 ELSE 0 END)::INTEGER AS value,
  (CASE noise_level_score WHEN 'Erg rustig' THEN 1 WHEN 'Precies goed' THEN 2 WHEN 'Rumoerig' THEN 3 WHEN 'Rustig' THEN 4 ELSE 0 END)::INTEGER AS noise,
  TRY_CAST(replace(score_food, ',', '.') AS DOUBLE) AS score_food,
  TRY_CAST(replace(score_service, ',', '.') AS DOUBLE) AS score_service,
  TRY_CAST(replace(score_decor, ',', '.') AS DOUBLE) AS score_decor,
  TRY_CAST(replace(review_score_overall, ',', '.') AS DOUBLE) AS review_score_overall,
  TRY_CAST(replace(score_total, ',', '.') AS DOUBLE) AS score_total
FROM p),
r AS (SELECT resto_id, count(*) AS reviews, count(review_score_overall) AS scored, median(review_score_overall) AS median_overall,
  avg(score_food) AS avg_food, avg(score_service) AS avg_service, avg(score_decor) AS avg_decor FROM prep GROUP BY resto_id)
SELECT resto_id, row_number() OVER (ORDER BY median_overall DESC NULLS LAST, scored DESC, resto_id) AS position, reviews, scored, median_overall, avg_food, avg_service, avg_decor FROM r
