-- uses: catalog_base
, iv AS (SELECT i.*, c.price FROM image_vectors i JOIN catalog c USING (appid)),
sp AS (
  SELECT appid, 'r' AS s, v_resnet::DOUBLE[] AS v, price FROM iv WHERE v_resnet IS NOT NULL
  UNION ALL SELECT appid, 'n', v_convnext::DOUBLE[], price FROM iv WHERE v_convnext IS NOT NULL
  UNION ALL SELECT appid, 'c', v_clip::DOUBLE[], price FROM iv WHERE v_clip IS NOT NULL
),
d AS (
  SELECT a.appid, a.s, b.price,
         row_number() OVER (PARTITION BY a.appid, a.s ORDER BY
           1 - list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))), b.appid) AS rnk
  FROM sp a JOIN sp b ON a.s = b.s AND a.appid <> b.appid
)
SELECT i.appid, i.price, avg(d.price) AS estimate, count(*)::INTEGER AS neighbors
FROM d JOIN iv i USING (appid) WHERE rnk <= 2 GROUP BY i.appid, i.price
