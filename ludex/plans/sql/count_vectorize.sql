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
SELECT review_id, term, count FROM counts WHERE term IN (SELECT term FROM vocab)
