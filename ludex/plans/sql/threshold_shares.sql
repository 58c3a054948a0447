-- uses: catalog_base, launch_base
SELECT t.threshold::BIGINT AS threshold,
       100.0 * count(*) FILTER (WHERE r.reviews_30d > t.threshold) / count(*) AS pct_above,
       100.0 * count(*) FILTER (WHERE r.reviews_30d < t.threshold) / count(*) AS pct_below
FROM target r, (VALUES (10), (50), (100), (500), (1000), (10000)) t(threshold)
GROUP BY t.threshold
