-- uses: catalog_base, launch_base
, tiers AS (SELECT appid, row_number() OVER (ORDER BY total DESC NULLS LAST, appid) AS rank FROM launch),
pages AS (SELECT appid, page, any_value(reviews) AS reviews FROM review_pages GROUP BY appid, page),
rows AS (
  SELECT appid, page, generate_subscripts(reviews, 1) AS pos, unnest(reviews) AS r FROM pages
),
firsts AS (
  SELECT * FROM (
    SELECT r.recommendationid AS review_id, appid, page, pos, r.author.authorid AS author_id, r.voted_up AS is_positive,
           TRY_CAST(r.weighted_vote_score AS DOUBLE) AS weight, r.written_during_early_access AS early_access,
           regexp_replace(r.review, '^\s+|\s+$', '', 'g') AS text,
           row_number() OVER (PARTITION BY r.recommendationid ORDER BY appid, page, pos) AS rn
    FROM rows WHERE r.recommendationid IS NOT NULL) WHERE rn = 1
),
numbered AS (SELECT f.*, row_number() OVER (PARTITION BY f.appid ORDER BY page, pos) AS n, t.rank FROM firsts f LEFT JOIN tiers t USING (appid))
SELECT review_id, appid, author_id, is_positive, weight, early_access, text FROM numbered
WHERE n <= CASE WHEN rank <= 100 THEN 1000 ELSE 10 END
