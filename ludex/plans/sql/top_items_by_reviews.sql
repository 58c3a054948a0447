-- uses: catalog_base, launch_base
SELECT rnk::INTEGER AS rank, appid, name, reviews_30d::BIGINT AS reviews_30d FROM (
  SELECT appid, name, reviews_30d, row_number() OVER (ORDER BY reviews_30d DESC, appid) AS rnk
  FROM cat_target WHERE reviews_30d IS NOT NULL)
WHERE rnk <= 20
