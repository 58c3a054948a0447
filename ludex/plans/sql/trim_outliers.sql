-- uses: catalog_base, launch_base
, t AS (SELECT appid, price, reviews_30d FROM cat_target WHERE reviews_30d IS NOT NULL),
p AS (SELECT quantile_cont(reviews_30d::DOUBLE, 0.99) AS p_r, quantile_cont(price, 0.99) AS p_p FROM t)
SELECT appid, price, reviews_30d::BIGINT AS reviews_30d FROM t, p
WHERE price > 0 AND reviews_30d < p_r AND price < p_p
