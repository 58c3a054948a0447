SELECT appid, batch_no::INTEGER AS first_batch, listed_at AS first_listed_at, listing_id::BIGINT AS first_listing_id FROM (
  SELECT *, row_number() OVER (PARTITION BY appid ORDER BY batch_no, listed_at, listing_id) AS rn FROM (
    SELECT regexp_replace(appid, '^\s+|\s+$', '', 'g') AS appid, batch_no, listed_at, listing_id FROM app_listings)
  WHERE appid <> '')
WHERE rn = 1
