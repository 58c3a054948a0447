-- uses: catalog_base, labels_base
, hits AS (
  SELECT b.price_band, f.label AS genre, count(*)::BIGINT AS items
  FROM banded b JOIN flags f USING (appid) WHERE f.kind = 'genre' AND f.flag = 1 AND b.price_band IS NOT NULL
  GROUP BY b.price_band, f.label
)
SELECT price_band, rnk::INTEGER AS rank, genre, items FROM (
  SELECT *, row_number() OVER (PARTITION BY price_band ORDER BY items DESC, genre) AS rnk FROM hits)
WHERE rnk <= 5
