SELECT appid, (pos - 1)::INTEGER AS position, video_id FROM (
  SELECT appid, generate_subscripts(ids, 1) AS pos, unnest(ids) AS video_id FROM (
    SELECT appid, list_transform(
             list_filter(regexp_extract_all(html, 'href="([^"]*)"', 1), lambda h: contains(h, 'watch?v=') AND NOT contains(h, 'shorts')),
             lambda h: split_part(substr(h, strpos(h, '=') + 1), '&', 1)) AS ids
    FROM video_searches))
