-- uses: catalog_base, labels_base
SELECT kind, label, CASE WHEN ones <= n - ones THEN 1 ELSE 0 END::INTEGER AS minority_value,
       least(ones, n - ones)::BIGINT AS minority_count
FROM (SELECT kind, label, sum(flag) AS ones, count(*) AS n FROM flags GROUP BY kind, label)
WHERE least(ones, n - ones) < 100
