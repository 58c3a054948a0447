-- uses: video_base
SELECT appid, videos FROM vl_norm
