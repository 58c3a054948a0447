-- uses: catalog_base, launch_base, labels_base
, t AS (
  SELECT b.price_band, c.reviews_30d::DOUBLE AS v FROM banded b JOIN cat_target c USING (appid)
  WHERE c.reviews_30d IS NOT NULL AND b.price_band IS NOT NULL
),
q AS (
  SELECT price_band, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM t GROUP BY price_band
)
SELECT q.price_band, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM t JOIN q USING (price_band) GROUP BY q.price_band, q1, median, q3
