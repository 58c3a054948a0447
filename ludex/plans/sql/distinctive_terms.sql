-- uses: catalog_base, launch_base, text_base
, arr AS (SELECT review_id, regexp_extract_all(lower(folded), '[\p{L}\p{Nd}\p{Mn}\p{Pc}][\p{L}\p{Nd}\p{Mn}\p{Pc}]+') AS t FROM folded),
terms AS (
  SELECT review_id, unnest(t) AS term FROM arr
  UNION ALL
  SELECT review_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM arr WHERE len(t) >= 2
),
counts AS (SELECT review_id, term, count(*)::INTEGER AS count FROM terms GROUP BY ALL),
st AS (SELECT term, count(*) AS df, sum(count) AS tf FROM counts GROUP BY term),
vocab AS (
  SELECT term FROM st WHERE df >= 5 AND df <= 0.75 * (SELECT count(*) FROM folded)
  ORDER BY tf DESC, term LIMIT 5000
)
, cv AS (SELECT review_id, term, count FROM counts WHERE term IN (SELECT term FROM vocab)),
idf AS (SELECT term, ln((1 + (SELECT count(*) FROM folded)) / (1 + count(*))) + 1 AS idf FROM cv GROUP BY term),
raw AS (SELECT cv.review_id, cv.term, cv.count * idf.idf AS raw FROM cv JOIN idf USING (term)),
tfidf AS (SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM raw)

, j AS (SELECT t.*, r.is_positive FROM tfidf t JOIN reviews r USING (review_id)),
n AS (SELECT count(*) FILTER (WHERE is_positive) AS np, count(*) FILTER (WHERE NOT is_positive) AS nn
      FROM reviews),
d AS (
  SELECT term, coalesce(sum(weight) FILTER (WHERE is_positive) / nullif(any_value(np), 0), 0)
             - coalesce(sum(weight) FILTER (WHERE NOT is_positive) / nullif(any_value(nn), 0), 0) AS diff
  FROM j, n GROUP BY term
)
SELECT 'positive' AS side, rnk::INTEGER AS rank, term, diff FROM (SELECT *, row_number() OVER (ORDER BY diff DESC, term) AS rnk FROM d) WHERE rnk <= 100
UNION ALL
SELECT 'negative', rnk::INTEGER, term, diff FROM (SELECT *, row_number() OVER (ORDER BY diff ASC, term) AS rnk FROM d) WHERE rnk <= 100
