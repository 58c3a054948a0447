-- uses: catalog_base, launch_base
, sources AS (
  SELECT 'details' AS stage, regexp_replace(appid, '^\s+|\s+$', '', 'g') AS appid FROM app_listings
  UNION SELECT 'video_search', appid FROM catalog
  UNION SELECT 'image', appid FROM catalog
  UNION SELECT 'reviews', appid FROM (SELECT appid FROM launch ORDER BY total DESC NULLS LAST, appid LIMIT 20000)
  UNION SELECT 'video_stats', appid FROM video_searches
),
fetched AS (
  SELECT 'details' AS stage, appid FROM app_details
  UNION SELECT 'video_search', appid FROM video_searches
  UNION SELECT 'image', appid FROM image_vectors
  UNION SELECT 'reviews', appid FROM review_pages
  UNION SELECT 'video_stats', appid FROM video_lists
)
SELECT stage, appid FROM sources WHERE appid <> '' AND (stage, appid) NOT IN (SELECT (stage, appid) FROM fetched)
