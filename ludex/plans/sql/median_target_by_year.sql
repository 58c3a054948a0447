-- uses: catalog_base, launch_base
SELECT release_year, count(*) AS items, quantile_cont(reviews_30d::DOUBLE, 0.5) AS median_reviews_30d
FROM cat_target WHERE reviews_30d IS NOT NULL AND release_year IS NOT NULL GROUP BY release_year
