-- uses: catalog_base, launch_base, history_base
SELECT appid,
  CASE WHEN dev_prior_count IS NULL THEN pub_prior_count ELSE dev_prior_count END AS dev_prior_count,
  CASE WHEN dev_prior_count IS NULL THEN pub_is_first ELSE dev_is_first END::INTEGER AS dev_is_first,
  CASE WHEN dev_prior_count IS NULL THEN pub_prior_ema ELSE dev_prior_ema END AS dev_prior_ema,
  CASE WHEN dev_prior_count IS NULL THEN pub_prior_max ELSE dev_prior_max END AS dev_prior_max,
  CASE WHEN pub_prior_count IS NULL THEN dev_prior_count ELSE pub_prior_count END AS pub_prior_count,
  CASE WHEN pub_prior_count IS NULL THEN dev_is_first ELSE pub_is_first END::INTEGER AS pub_is_first,
  CASE WHEN pub_prior_count IS NULL THEN dev_prior_ema ELSE pub_prior_ema END AS pub_prior_ema,
  CASE WHEN pub_prior_count IS NULL THEN dev_prior_max ELSE pub_prior_max END AS pub_prior_max
FROM hist_wide WHERE dev_prior_count IS NOT NULL OR pub_prior_count IS NOT NULL
