-- uses: catalog_base, launch_base
, m AS (
  SELECT 'price' AS col, count(price) AS n, skewness(price) AS s, kurtosis(price) AS k FROM cat_target
  UNION ALL
  SELECT 'reviews_30d', count(reviews_30d), skewness(reviews_30d::DOUBLE), kurtosis(reviews_30d::DOUBLE) FROM cat_target
)
SELECT col AS "column", n, s AS skewness, k AS kurtosis, abs(s) > 1 AS skewed, k > 2 AS heavy FROM m
