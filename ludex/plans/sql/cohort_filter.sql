-- uses: catalog_base, launch_base, video_base
SELECT 'paid' AS cohort, appid FROM cat_target WHERE price > 0 AND price <= 100
UNION ALL SELECT 'reviewed', appid FROM cat_target WHERE reviews_30d >= 10
UNION ALL SELECT 'engaged', c.appid FROM cat_target c JOIN scored s USING (appid) WHERE s.score > 0
