-- Creator histories over reviews_30d and price; needs catalog_base and launch_base.
hist_input AS (
  SELECT appid, 'developer' AS role, developer AS creator, release_date, name, reviews_30d AS v, price AS p FROM cat_target
  UNION ALL
  SELECT appid, 'publisher' AS role, publisher AS creator, release_date, name, reviews_30d AS v, price AS p FROM cat_target
),
hist_lists AS (
  SELECT appid, role, creator,
         CASE WHEN creator IS NULL THEN NULL ELSE (row_number() OVER w - 1) END AS cnt,
         list(coalesce(v, 0)::DOUBLE) OVER w1 AS vl,
         list(coalesce(p, 0)::DOUBLE) OVER w1 AS pl
  FROM hist_input
  WINDOW w AS (PARTITION BY role, creator ORDER BY release_date, name, appid),
         w1 AS (PARTITION BY role, creator ORDER BY release_date, name, appid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
creator_hist AS (
  SELECT appid, role, creator, cnt::INTEGER AS prior_count,
         CASE WHEN cnt = 0 THEN 1 ELSE 0 END AS is_first,
         CASE WHEN creator IS NULL OR coalesce(len(vl), 0) = 0 THEN 0.0 ELSE list_reduce(vl, lambda acc, x: 0.5 * x + 0.5 * acc) END AS prior_ema,
         CASE WHEN creator IS NULL OR coalesce(len(vl), 0) = 0 THEN 0.0 ELSE list_max(vl) END AS prior_max,
         CASE WHEN creator IS NULL OR coalesce(len(pl), 0) = 0 THEN 0.0 ELSE list_reduce(pl, lambda acc, x: 0.5 * x + 0.5 * acc) END AS price_ema,
         CASE WHEN creator IS NULL OR coalesce(len(pl), 0) = 0 THEN 0.0 ELSE list_max(pl) END AS price_max
  FROM hist_lists
),
hist_wide AS (
  SELECT appid,
    max(CASE WHEN role = 'developer' THEN prior_count END) AS dev_prior_count,
    max(CASE WHEN role = 'developer' THEN is_first END) AS dev_is_first,
    max(CASE WHEN role = 'developer' THEN prior_ema END) AS dev_prior_ema,
    max(CASE WHEN role = 'developer' THEN prior_max END) AS dev_prior_max,
    max(CASE WHEN role = 'publisher' THEN prior_count END) AS pub_prior_count,
    max(CASE WHEN role = 'publisher' THEN is_first END) AS pub_is_first,
    max(CASE WHEN role = 'publisher' THEN prior_ema END) AS pub_prior_ema,
    max(CASE WHEN role = 'publisher' THEN prior_max END) AS pub_prior_max,
    max(CASE WHEN role = 'developer' THEN price_ema END) AS dev_price_ema,
    max(CASE WHEN role = 'developer' THEN price_max END) AS dev_price_max,
    max(CASE WHEN role = 'publisher' THEN price_ema END) AS pub_price_ema,
    max(CASE WHEN role = 'publisher' THEN price_max END) AS pub_price_max
  FROM creator_hist GROUP BY appid
)
