-- Fitted label vocabulary and long flags; needs catalog_base.
n_items AS (SELECT count(*) AS n FROM catalog),
lab AS (
  SELECT 'genre' AS kind, g AS label FROM (SELECT DISTINCT appid, unnest(genres) AS g FROM catalog)
  UNION ALL
  SELECT 'category', g FROM (SELECT DISTINCT appid, unnest(categories) AS g FROM catalog)
),
vocab AS (SELECT kind, label FROM lab WHERE label IS NOT NULL GROUP BY kind, label HAVING count(*) >= 0.05 * (SELECT n FROM n_items)),
flags AS (
  SELECT c.appid, v.kind, v.label,
         CASE WHEN list_contains(CASE WHEN v.kind = 'genre' THEN c.genres ELSE c.categories END, v.label) THEN 1 ELSE 0 END::INTEGER AS flag
  FROM catalog c, vocab v
),
banded AS (
  SELECT *, CASE WHEN price IS NULL OR isnan(price) OR price < 0 THEN NULL
            WHEN price = 0 THEN 'Free'
            WHEN price < 5 THEN '[0.01,4.99]' WHEN price < 10 THEN '[5.00,9.99]'
            WHEN price < 15 THEN '[10.00,14.99]' WHEN price < 20 THEN '[15.00,19.99]'
            WHEN price < 30 THEN '[20.00,29.99]' WHEN price < 40 THEN '[30.00,39.99]'
            ELSE '>40' END AS price_band
  FROM catalog
)
