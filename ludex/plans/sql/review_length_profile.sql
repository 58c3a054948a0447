-- uses: catalog_base, launch_base, text_base
, w AS (
  SELECT is_positive, CASE WHEN trim(regexp_replace(text, '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) = '' THEN 0
         ELSE len(string_split(trim(regexp_replace(text, '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ' ')) END AS words
  FROM reviews
),
m AS (
  SELECT is_positive, words AS mode_words FROM (
    SELECT is_positive, words, row_number() OVER (PARTITION BY is_positive ORDER BY count(*) DESC, words) AS r
    FROM w GROUP BY is_positive, words) WHERE r = 1
)
SELECT is_positive, count(*) AS reviews, avg(words) AS mean_words, any_value(mode_words)::INTEGER AS mode_words,
       quantile_cont(words::DOUBLE, 0.5) AS median_words, max(words)::INTEGER AS max_words
FROM w JOIN m USING (is_positive) GROUP BY is_positive
