WITH found AS (SELECT appid, page, generate_subscripts(reviews, 1) AS pos, unnest(reviews) AS r FROM review_pages),
firsts AS (
  SELECT * FROM found WHERE r.recommendationid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.recommendationid ORDER BY appid, page, pos) = 1
)
SELECT appid, count(*) AS reviews, count(*) FILTER (WHERE r.voted_up) AS positive,
       count(*) FILTER (WHERE r.voted_up) / count(*) AS positive_share
FROM firsts GROUP BY appid
