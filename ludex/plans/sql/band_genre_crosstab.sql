-- uses: catalog_base, labels_base
, bands AS (SELECT DISTINCT price_band FROM banded WHERE price_band IS NOT NULL),
genres AS (SELECT label AS genre FROM vocab WHERE kind = 'genre'),
hits AS (
  SELECT b.price_band, f.label AS genre, count(*) AS items
  FROM banded b JOIN flags f USING (appid) WHERE f.kind = 'genre' AND f.flag = 1 AND b.price_band IS NOT NULL
  GROUP BY b.price_band, f.label
)
SELECT d.price_band, g.genre, coalesce(h.items, 0)::BIGINT AS items
FROM bands d CROSS JOIN genres g LEFT JOIN hits h ON h.price_band = d.price_band AND h.genre = g.genre
