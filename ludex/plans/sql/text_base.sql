-- Distinct reviews, stripped and folded text, tokens; needs catalog_base, launch_base.
-- The translate() pair maps the full-width forms U+FF01-U+FF5E to ASCII U+0021-U+007E.
tiers AS (SELECT appid, row_number() OVER (ORDER BY total DESC NULLS LAST, appid) AS rank FROM launch),
pages AS (SELECT appid, page, any_value(reviews) AS reviews FROM review_pages GROUP BY appid, page),
rrows AS (SELECT appid, page, generate_subscripts(reviews, 1) AS pos, unnest(reviews) AS r FROM pages),
firsts AS (
  SELECT * FROM (
    SELECT r.recommendationid AS review_id, appid, page, pos, r.author.authorid AS author_id, r.voted_up AS is_positive,
           TRY_CAST(r.weighted_vote_score AS DOUBLE) AS weight, r.written_during_early_access AS early_access,
           regexp_replace(r.review, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS text,
           row_number() OVER (PARTITION BY r.recommendationid ORDER BY appid, page, pos) AS rn
    FROM rrows WHERE r.recommendationid IS NOT NULL) WHERE rn = 1
),
reviews AS (
  SELECT review_id, appid, author_id, is_positive, weight, early_access, text FROM (
    SELECT f.*, row_number() OVER (PARTITION BY f.appid ORDER BY page, pos) AS n, t.rank FROM firsts f LEFT JOIN tiers t USING (appid))
  WHERE n <= CASE WHEN rank <= 100 THEN 1000 ELSE 10 END
),
stripped AS (
  SELECT review_id, trim(regexp_replace(regexp_replace(regexp_replace(text, 'http[^\t\n\x{0B}\f\r\x{85}\p{Z}]+', '', 'g'),
           '\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]', '', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) AS stripped
  FROM reviews
),
folded AS (
  SELECT review_id, stripped,
         lower(trim(regexp_replace(regexp_replace(translate(strip_accents(regexp_replace(stripped, '\p{M}+', '', 'g')), '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~'),
           '[^\p{L}\p{Nd}\t\n\x{0B}\f\r\x{85}\p{Z}.,!?"''()$%;\-&/]', ' ', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g'))) AS folded
  FROM stripped
),
stops AS (SELECT DISTINCT word FROM word_lexicon WHERE is_stop),
tok_arrays AS (
  SELECT review_id, list_filter(string_split_regex(regexp_replace(folded, '[^a-z\t\n\x{0B}\f\r\x{85}\p{Z}]', '', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+'),
                                lambda t: t <> '' AND NOT list_contains(sl.sw, t)) AS tokens
  FROM folded, (SELECT coalesce(list(word), []) AS sw FROM stops) sl
),
tokens AS (
  SELECT review_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS position, unnest(tokens) AS token FROM tok_arrays
),
lemmas AS (SELECT word, min(lemma) AS lemma FROM word_lexicon GROUP BY word),
roots AS (SELECT t.review_id, t.position, t.token, coalesce(l.lemma, t.token) AS root FROM tokens t LEFT JOIN lemmas l ON l.word = t.token)
