-- uses: video_base
SELECT * FROM engagement
