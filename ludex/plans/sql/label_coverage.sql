-- uses: catalog_base, labels_base
, per_item AS (
  SELECT c.appid,
         coalesce(max(f.flag) FILTER (WHERE f.kind = 'genre'), 0) AS g,
         coalesce(max(f.flag) FILTER (WHERE f.kind = 'category'), 0) AS k
  FROM catalog c LEFT JOIN flags f USING (appid) GROUP BY c.appid
)
SELECT kind, label, sum(flag)::BIGINT AS items FROM flags GROUP BY kind, label
UNION ALL SELECT 'none', 'no_genre', count(*) FILTER (WHERE g = 0) FROM per_item
UNION ALL SELECT 'none', 'no_category', count(*) FILTER (WHERE k = 0) FROM per_item
UNION ALL SELECT 'none', 'neither', count(*) FILTER (WHERE g = 0 AND k = 0) FROM per_item
