-- uses: catalog_base
, s AS (
  SELECT appid, categories, genres,
    len(list_intersect(list_distinct(categories), ['Multi-player', 'Online PvP', 'Co-op', 'Online Co-op', 'Shared/Split Screen', 'Cross-Platform Multiplayer', 'PvP', 'LAN Co-op'])) AS mp,
    len(list_intersect(list_distinct(categories), ['Achievements', 'Cloud Saves', 'Trading Cards', 'Leaderboards', 'Stats'])) AS st
  FROM catalog
)
SELECT appid, (CASE WHEN mp > 0 THEN 1 ELSE 0 END)::INTEGER AS multiplayer_any, mp::INTEGER AS multiplayer_count,
       st::INTEGER AS store_count, (CASE WHEN st = 0 THEN 0 WHEN st = 5 THEN 1 ELSE 2 END)::INTEGER AS store_code,
       (CASE WHEN list_contains(categories, 'Full controller support') THEN 0
             WHEN list_contains(categories, 'Partial Controller Support') THEN 1 ELSE 2 END)::INTEGER AS controller,
       len(list_distinct(genres))::INTEGER AS genre_count
FROM s
