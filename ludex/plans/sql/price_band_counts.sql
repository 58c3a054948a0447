-- uses: catalog_base
, bands AS (
  SELECT CASE WHEN price IS NULL OR isnan(price) OR price < 0 THEN NULL
            WHEN price = 0 THEN 'Free'
            WHEN price < 5 THEN '[0.01,4.99]' WHEN price < 10 THEN '[5.00,9.99]'
            WHEN price < 15 THEN '[10.00,14.99]' WHEN price < 20 THEN '[15.00,19.99]'
            WHEN price < 30 THEN '[20.00,29.99]' WHEN price < 40 THEN '[30.00,39.99]'
            ELSE '>40' END AS price_band FROM catalog),
domain AS (SELECT * FROM (VALUES ('Free', 1), ('[0.01,4.99]', 2), ('[5.00,9.99]', 3), ('[10.00,14.99]', 4),
  ('[15.00,19.99]', 5), ('[20.00,29.99]', 6), ('[30.00,39.99]', 7), ('>40', 8)) AS t(price_band, band_order))
SELECT d.price_band, d.band_order::INTEGER AS band_order, count(b.price_band)::BIGINT AS items,
       count(b.price_band) / (SELECT count(price_band) FROM bands)::DOUBLE AS share
FROM domain d LEFT JOIN bands b USING (price_band)
GROUP BY d.price_band, d.band_order
