-- uses: catalog_base, launch_base, text_base
, every AS (SELECT review_id, appid, coalesce(is_positive, false)::INT AS positive, text FROM firsts),
plain AS (
  SELECT * EXCLUDE (text), regexp_replace(regexp_replace(text, 'http[^\t\n\x{0B}\f\r\x{85}\p{Z}]+', '', 'g'),
           '\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]', '', 'g') AS stripped FROM every
),
letters AS (
  SELECT * EXCLUDE (stripped), lower(regexp_replace(translate(strip_accents(regexp_replace(stripped, '\p{M}+', '', 'g')),
           'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ＂＇（）＄％；－＆／．，！？',
           'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"''()$%;-&/.,!?'),
           '[^\p{L}\p{Nd}\t\n\x{0B}\f\r\x{85}\p{Z}.,!?"''()$%;\-&/]', ' ', 'g')) AS folded FROM plain
),
words AS (
  SELECT DISTINCT review_id, appid, positive, unnest(string_split_regex(regexp_replace(folded, '[^a-z\t\n\x{0B}\f\r\x{85}\p{Z}]', '', 'g'),
         '[\t\n\x{0B}\f\r\x{85}\p{Z}]+')) AS word FROM letters
),
mentioned AS (
  SELECT DISTINCT review_id, appid, positive, lemma AS root FROM words JOIN lemmas USING (word)
  WHERE word IN (SELECT word FROM word_lexicon WHERE pos = 'NOUN') AND word NOT IN (SELECT word FROM stops)
)
SELECT m.appid, root, count(*) AS mentions, avg(m.positive) AS positive_share, any_value(item_share) AS item_share
FROM mentioned m JOIN (SELECT appid, avg(positive) AS item_share FROM every GROUP BY appid) USING (appid) GROUP BY m.appid, root
