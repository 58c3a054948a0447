-- uses: catalog_base, launch_base
SELECT 'price' AS "column", count(price) AS count, avg(price) AS mean, stddev_samp(price) AS stddev,
       min(price) AS min, max(price) AS max,
       quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.9) AS p90,
       quantile_cont(price, 0.95) AS p95, quantile_cont(price, 0.99) AS p99
FROM cat_target
UNION ALL
SELECT 'reviews_30d', count(reviews_30d), avg(reviews_30d), stddev_samp(reviews_30d),
       min(reviews_30d)::DOUBLE, max(reviews_30d)::DOUBLE,
       quantile_cont(reviews_30d::DOUBLE, 0.5), quantile_cont(reviews_30d::DOUBLE, 0.75), quantile_cont(reviews_30d::DOUBLE, 0.9),
       quantile_cont(reviews_30d::DOUBLE, 0.95), quantile_cont(reviews_30d::DOUBLE, 0.99)
FROM cat_target
