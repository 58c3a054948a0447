-- uses: catalog_base, launch_base, text_base
, nouns AS (SELECT DISTINCT word FROM word_lexicon WHERE pos = 'NOUN')
SELECT review_id, list(root ORDER BY position) AS nouns FROM roots WHERE token IN (SELECT word FROM nouns)
GROUP BY review_id HAVING count(*) >= 5
