-- Normalised gaming videos and their four slots.
vl_first AS (
  SELECT appid, items FROM (
    SELECT appid, items, row_number() OVER (PARTITION BY appid ORDER BY fetched_at, name) AS rn FROM video_lists)
  WHERE rn = 1
),
vl_norm AS (
  SELECT appid, list_transform(list_filter(items, lambda v: v.snippet.categoryId = '20'), lambda v: {
      'id': v.id, 'title': v.snippet.title, 'channel': v.snippet.channelTitle,
      'views': CASE WHEN regexp_full_match(v.statistics.viewCount, '[0-9]+') THEN TRY_CAST(v.statistics.viewCount AS BIGINT) END,
      'likes': CASE WHEN regexp_full_match(v.statistics.likeCount, '[0-9]+') THEN TRY_CAST(v.statistics.likeCount AS BIGINT) END,
      'favorites': CASE WHEN regexp_full_match(v.statistics.favoriteCount, '[0-9]+') THEN TRY_CAST(v.statistics.favoriteCount AS BIGINT) END,
      'comments': CASE WHEN regexp_full_match(v.statistics.commentCount, '[0-9]+') THEN TRY_CAST(v.statistics.commentCount AS BIGINT) END}) AS videos
  FROM vl_first
),
slots AS (
  SELECT appid,
    coalesce(videos[1].views, 0)::BIGINT AS views_1, coalesce(videos[1].likes, 0)::BIGINT AS likes_1, coalesce(videos[1].comments, 0)::BIGINT AS comments_1,
    coalesce(videos[2].views, 0)::BIGINT AS views_2, coalesce(videos[2].likes, 0)::BIGINT AS likes_2, coalesce(videos[2].comments, 0)::BIGINT AS comments_2,
    coalesce(videos[3].views, 0)::BIGINT AS views_3, coalesce(videos[3].likes, 0)::BIGINT AS likes_3, coalesce(videos[3].comments, 0)::BIGINT AS comments_3,
    coalesce(videos[4].views, 0)::BIGINT AS views_4, coalesce(videos[4].likes, 0)::BIGINT AS likes_4, coalesce(videos[4].comments, 0)::BIGINT AS comments_4
  FROM vl_norm
),
scored AS (
  SELECT *, CASE WHEN greatest(views_1, likes_1, comments_1, views_2, likes_2, comments_2, views_3, likes_3, comments_3, views_4, likes_4, comments_4) > 0 THEN
    (0.5 * log10(views_1 + 1) + 0.3 * log10(likes_1 + 1) + 0.2 * log10(comments_1 + 1))
  + (0.5 * log10(views_2 + 1) + 0.3 * log10(likes_2 + 1) + 0.2 * log10(comments_2 + 1))
  + (0.5 * log10(views_3 + 1) + 0.3 * log10(likes_3 + 1) + 0.2 * log10(comments_3 + 1))
  + (0.5 * log10(views_4 + 1) + 0.3 * log10(likes_4 + 1) + 0.2 * log10(comments_4 + 1)) ELSE 0.0 END AS score
  FROM slots
),
engagement AS (
  SELECT *, CASE WHEN (SELECT max(score) FROM scored) > 0 THEN score / (SELECT max(score) FROM scored) ELSE score END AS engagement
  FROM scored
)
