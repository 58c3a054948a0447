WITH ids AS (
  SELECT appid, batch_no, count(*) AS n
  FROM (SELECT regexp_replace(appid, '^\s+|\s+$', '', 'g') AS appid, batch_no FROM app_listings)
  WHERE appid <> '' GROUP BY ALL
),
marked AS (SELECT *, min(batch_no) OVER (PARTITION BY appid) AS first_batch FROM ids)
SELECT batch_no::INTEGER AS batch_no, count(*) FILTER (WHERE batch_no = first_batch) AS new_ids,
       count(*) FILTER (WHERE batch_no > first_batch) AS earlier_ids, count(*) FILTER (WHERE n > 1) AS repeated_ids
FROM marked GROUP BY 1
