-- uses: video_base
SELECT appid, views_1 + views_2 + views_3 + views_4 AS total_views,
       likes_1 + likes_2 + likes_3 + likes_4 AS total_likes,
       comments_1 + comments_2 + comments_3 + comments_4 AS total_comments,
       (likes_1 + likes_2 + likes_3 + likes_4) / CASE WHEN views_1 + views_2 + views_3 + views_4 = 0 THEN 1 ELSE views_1 + views_2 + views_3 + views_4 END::DOUBLE AS like_rate,
       (comments_1 + comments_2 + comments_3 + comments_4) / CASE WHEN views_1 + views_2 + views_3 + views_4 = 0 THEN 1 ELSE views_1 + views_2 + views_3 + views_4 END::DOUBLE AS comment_rate
FROM slots
