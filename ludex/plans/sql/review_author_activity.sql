WITH found AS (
  SELECT 0 AS crawl, appid AS item, page::BIGINT AS page, generate_subscripts(reviews, 1) AS pos, appid, unnest(reviews) AS r FROM review_pages
  UNION ALL
  SELECT 1, '', page_id, generate_subscripts(reviews, 1), appid, unnest(reviews) FROM launch_review_pages
),
firsts AS (
  SELECT * FROM found WHERE r.recommendationid IS NOT NULL AND r.author.authorid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.recommendationid ORDER BY crawl, item, page, pos) = 1
)
SELECT r.author.authorid AS author_id, count(*) AS reviews,
       avg(CASE WHEN r.voted_up THEN 1.0 ELSE 0.0 END) AS positive_share, count(DISTINCT appid) AS items
FROM firsts GROUP BY 1
