-- uses: catalog_base, launch_base
SELECT appid, rank::INTEGER AS rank, CASE WHEN rank <= 100 THEN 'top' ELSE 'rest' END AS tier, total FROM (
  SELECT appid, total, row_number() OVER (ORDER BY total DESC NULLS LAST, appid) AS rank FROM launch)
WHERE rank <= 20000
