-- uses: catalog_base
, n AS (SELECT count(*) AS n FROM catalog),
lab AS (
  SELECT 'genre' AS kind, g AS label FROM (SELECT DISTINCT appid, unnest(genres) AS g FROM catalog)
  UNION ALL
  SELECT 'category', g FROM (SELECT DISTINCT appid, unnest(categories) AS g FROM catalog)
),
vocab AS (SELECT kind, label FROM lab WHERE label IS NOT NULL GROUP BY kind, label HAVING count(*) >= 0.05 * (SELECT n FROM n))
SELECT c.appid, v.kind, v.label,
       CASE WHEN list_contains(CASE WHEN v.kind = 'genre' THEN c.genres ELSE c.categories END, v.label) THEN 1 ELSE 0 END::INTEGER AS flag
FROM catalog c, vocab v
