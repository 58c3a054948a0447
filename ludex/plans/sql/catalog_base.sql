-- Accepted catalogue and parsed responses, for DuckDB over the raw tables.
parsed AS (
  SELECT fetch_id, appid, fetched_at,
         json_valid(payload) AS ok,
         CASE WHEN json_valid(payload) THEN json_extract(payload, '$."' || appid || '"') END AS body
  FROM app_details
),
fields AS (
  SELECT fetch_id, appid, fetched_at, ok, body,
         json_extract(body, '$.data') AS data,
         json_extract_string(body, '$.success') AS success
  FROM parsed
),
typed AS (
  SELECT *,
         try_strptime(json_extract_string(data, '$.release_date.date'), '%d %b, %Y')::DATE AS release_date,
         json_extract_string(data, '$.release_date.coming_soon') AS coming_soon
  FROM fields
),
responses AS (
  SELECT fetch_id, appid, fetched_at,
         CASE WHEN NOT ok THEN 'malformed'
              WHEN coalesce(success, 'false') <> 'true' THEN 'no_content'
              WHEN data IS NULL OR json_type(data) = 'NULL' THEN 'no_content'
              WHEN coalesce(coming_soon, 'true') = 'true' THEN 'coming_soon'
              WHEN release_date IS NULL THEN 'bad_date'
         END AS reject_reason,
         json_extract_string(data, '$.name') AS name,
         coalesce(length(json_extract_string(data, '$.short_description')), 0)::INTEGER AS description_len,
         CASE WHEN json_extract(data, '$.price_overview') IS NULL OR json_type(json_extract(data, '$.price_overview')) = 'NULL' THEN 0.0
              ELSE json_extract(data, '$.price_overview.initial')::BIGINT / 100.0 END AS price,
         list_filter(list_transform(string_split(replace(split_part(coalesce(json_extract_string(data, '$.supported_languages'), ''), '<br>', 1), '<strong>*</strong>', ''), ','), lambda s: trim(s, ' ')), lambda s: s <> '') AS languages,
         json_extract_string(data, '$.developers[0]') AS developer,
         json_extract_string(data, '$.publishers[0]') AS publisher,
         coalesce(json_extract_string(data, '$.genres[*].description'), []::VARCHAR[]) AS genres,
         coalesce(json_extract_string(data, '$.categories[*].description'), []::VARCHAR[]) AS categories,
         release_date
  FROM typed
),
catalog AS (
  SELECT appid, name, description_len, price, languages, len(languages)::INTEGER AS num_languages,
         developer, publisher, genres, categories, release_date, year(release_date)::INTEGER AS release_year, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM responses WHERE reject_reason IS NULL)
  WHERE rn = 1
)
