-- uses: catalog_base
, latest AS (
  SELECT r.appid, r.fetch_id, r.fetched_at, r.reject_reason, json_extract_string(f.data, '$.release_date.date') AS stated_date,
         count(*) OVER (PARTITION BY r.appid) AS attempts, count(*) FILTER (WHERE r.reject_reason IS NULL) OVER (PARTITION BY r.appid) AS accepted,
         row_number() OVER (PARTITION BY r.appid ORDER BY r.fetched_at DESC, r.fetch_id DESC) AS place
  FROM responses r JOIN fields f USING (fetch_id)
)
SELECT appid, attempts, fetch_id AS last_fetch_id, fetched_at AS last_fetched_at, reject_reason,
       CASE WHEN reject_reason NOT IN ('malformed', 'no_content') THEN stated_date END AS stated_date
FROM latest WHERE place = 1 AND accepted = 0
