-- uses: catalog_base, launch_base, history_base
, wide AS (
  SELECT c.appid, c.price, c.description_len::DOUBLE AS description_len, c.num_languages::DOUBLE AS num_languages,
         c.release_year::DOUBLE AS release_year, c.reviews_30d::DOUBLE AS reviews_30d,
         h.dev_prior_count::DOUBLE AS dev_prior_count, h.dev_prior_max, h.pub_prior_count::DOUBLE AS pub_prior_count, h.pub_prior_max
  FROM cat_target c LEFT JOIN hist_wide h USING (appid)
),
long_ AS (
  UNPIVOT wide ON price, description_len, num_languages, release_year, reviews_30d, dev_prior_count, dev_prior_max, pub_prior_count, pub_prior_max
  INTO NAME col VALUE v
),
pairs AS (
  SELECT a.col AS column_a, b.col AS column_b, a.v AS va, b.v AS vb
  FROM long_ a JOIN long_ b ON a.appid = b.appid
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL AND NOT isnan(a.v) AND NOT isnan(b.v)
),
ranked AS (
  SELECT column_a, column_b,
         rank() OVER (PARTITION BY column_a, column_b ORDER BY va) + (count(*) OVER (PARTITION BY column_a, column_b, va) - 1) / 2.0 AS ra,
         rank() OVER (PARTITION BY column_a, column_b ORDER BY vb) + (count(*) OVER (PARTITION BY column_a, column_b, vb) - 1) / 2.0 AS rb
  FROM pairs
)
SELECT column_a, column_b, count(*)::BIGINT AS n,
       CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS rho
FROM ranked GROUP BY column_a, column_b
