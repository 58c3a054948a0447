-- uses: catalog_base, launch_base
, hi AS (SELECT quantile_cont(reviews_30d::DOUBLE, 0.98) AS hi FROM target),
binned AS (
  SELECT CASE WHEN v >= hi THEN 24 ELSE least(floor(v * 24 / hi) + 1, 24) END::INTEGER AS bin
  FROM (SELECT reviews_30d::DOUBLE AS v FROM target), hi WHERE v <= hi
)
SELECT b.bin::INTEGER AS bin, (b.bin - 1) * (hi / 24) AS lo, b.bin * (hi / 24) AS hi,
       coalesce((SELECT count(*) FROM binned x WHERE x.bin = b.bin), 0)::BIGINT AS items
FROM range(1, 25) b(bin), hi
