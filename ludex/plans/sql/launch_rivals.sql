-- uses: catalog_base, launch_base
, launches AS (
  SELECT c.appid, c.release_date, t.reviews_30d, list_filter(c.genres,
         lambda g: g IN ('Action', 'Adventure', 'Casual', 'Indie', 'RPG', 'Simulation', 'Strategy')) AS main
  FROM catalog c LEFT JOIN target t USING (appid)
),
pairs AS (
  SELECT a.appid, b.appid AS rival, b.reviews_30d FROM launches a JOIN launches b
  ON a.appid <> b.appid AND abs(date_diff('day', a.release_date, b.release_date)) <= 30 AND list_has_any(a.main, b.main)
)
SELECT l.appid, count(rival) AS rivals, coalesce(sum(p.reviews_30d), 0)::BIGINT AS rival_reviews,
       first(rival ORDER BY p.reviews_30d DESC, rival) FILTER (WHERE p.reviews_30d IS NOT NULL) AS strongest_rival
FROM launches l LEFT JOIN pairs p USING (appid) GROUP BY l.appid
