-- uses: catalog_base, launch_base, text_base
, terms AS (
  SELECT r.is_positive, 1 AS n, unnest(a.tokens) AS term FROM tok_arrays a JOIN reviews r USING (review_id)
  UNION ALL
  SELECT r.is_positive, 2, unnest(list_transform(range(1, len(a.tokens)), lambda i: a.tokens[i] || ' ' || a.tokens[i + 1]))
  FROM tok_arrays a JOIN reviews r USING (review_id) WHERE len(a.tokens) >= 2
),
c AS (SELECT is_positive, n, term, count(*) AS occurrences FROM terms GROUP BY ALL)
SELECT is_positive, n::INTEGER AS n, rnk::INTEGER AS rank, term, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY is_positive, n ORDER BY occurrences DESC, term) AS rnk FROM c)
WHERE rnk <= 100
