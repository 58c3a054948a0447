-- uses: catalog_base
SELECT fetch_id, appid, fetched_at, previous_fetch_id, previous_price, price FROM (
  SELECT fetch_id, appid, fetched_at, price, lag(fetch_id) OVER w AS previous_fetch_id, lag(price) OVER w AS previous_price
  FROM responses WHERE reject_reason IS NULL WINDOW w AS (PARTITION BY appid ORDER BY fetched_at, fetch_id))
WHERE previous_fetch_id IS NOT NULL AND price IS DISTINCT FROM previous_price
