-- Launch windows and the 30-day target; needs catalog_base.
hist AS (
  SELECT appid, results FROM (
    SELECT appid, results, row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC) AS rn
    FROM review_histograms) WHERE rn = 1
),
hb AS (
  SELECT h.appid, c.release_date, h.results.rollup_type AS rtype,
         list_transform(h.results.rollups, lambda x: {'d': DATE '1970-01-01' + CAST(floor(x.date / 86400) AS INTEGER),
                                                      'up': coalesce(x.recommendations_up, 0),
                                                      'down': coalesce(x.recommendations_down, 0)}) AS b
  FROM hist h JOIN catalog c USING (appid)
  WHERE h.results IS NOT NULL AND len(h.results.rollups) > 0
),
ha AS (
  SELECT *, len(b) AS n,
         coalesce(list_position(list_transform(b, lambda x: x.d > release_date), true), 0) AS fa
  FROM hb
),
hk AS (
  SELECT *, CASE WHEN fa = 0 THEN n WHEN fa = 1 THEN 1 ELSE fa - 1 END AS anchor FROM ha
),
ht AS (
  SELECT *, b[anchor].d AS anchor_date,
         CASE WHEN rtype = 'week' THEN least(4, n - anchor + 1)
              WHEN rtype = 'month' THEN CASE WHEN day(release_date) > 15 AND anchor < n THEN 2 ELSE 1 END
              ELSE 0 END AS take
  FROM hk
),
hd AS (
  SELECT appid, anchor_date,
         CASE WHEN take > 0 THEN coalesce(list_sum(list_transform(b[anchor:anchor + take - 1], lambda x: x.up)), 0) ELSE 0 END::BIGINT AS up,
         CASE WHEN take > 0 THEN coalesce(list_sum(list_transform(b[anchor:anchor + take - 1], lambda x: x.down)), 0) ELSE 0 END::BIGINT AS down,
         greatest(CASE WHEN rtype = 'week' THEN 7 * take - (day(release_date) - day(b[anchor].d))
                       WHEN rtype = 'month' THEN CASE WHEN take = 2 THEN 60 - day(release_date) ELSE 30 - day(release_date) END
                       ELSE 0 END, 1)::INTEGER AS days
  FROM ht
),
launch AS (
  SELECT appid, anchor_date, up, down, up + down AS total, days,
         ((200 * up + days) // (2 * days)) / 100.0 AS up_per_day,
         ((200 * down + days) // (2 * days)) / 100.0 AS down_per_day,
         ((200 * (up + down) + days) // (2 * days)) / 100.0 AS total_per_day
  FROM hd
),
target AS (
  SELECT appid, total, days, floor(total * (ln(31) / ln(1 + days)))::BIGINT AS reviews_30d FROM launch
),
cat_target AS (
  SELECT c.*, t.total, t.reviews_30d FROM catalog c LEFT JOIN target t USING (appid)
)
