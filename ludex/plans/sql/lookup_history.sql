-- uses: catalog_base, launch_base, history_base
SELECT c.appid, coalesce(dev_prior_count, CASE WHEN h.appid IS NULL THEN 0 END) AS dev_prior_count,
  CASE WHEN h.appid IS NULL THEN 0 ELSE dev_is_first END::INTEGER AS dev_is_first,
  CASE WHEN h.appid IS NULL THEN 0.0 ELSE dev_price_ema END AS dev_prior_ema,
  CASE WHEN h.appid IS NULL THEN 0.0 ELSE dev_price_max END AS dev_prior_max,
  coalesce(pub_prior_count, CASE WHEN h.appid IS NULL THEN 0 END) AS pub_prior_count,
  CASE WHEN h.appid IS NULL THEN 0 ELSE pub_is_first END::INTEGER AS pub_is_first,
  CASE WHEN h.appid IS NULL THEN 0.0 ELSE pub_price_ema END AS pub_prior_ema,
  CASE WHEN h.appid IS NULL THEN 0.0 ELSE pub_price_max END AS pub_prior_max
FROM catalog c LEFT JOIN hist_wide h USING (appid)
