-- The 20 smallest review ids with text cut to 50 code points.
SELECT review_id,
       CASE WHEN length(text) <= 50 THEN text ELSE substr(text, 1, 47) || '...' END AS text_preview,
       label, split
FROM review_corpus
ORDER BY review_id
LIMIT 20
