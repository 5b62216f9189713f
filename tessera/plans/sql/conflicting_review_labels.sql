-- Valid review texts repeated with both sentiment labels.
WITH v AS (
  SELECT review_id, text,
         lower(regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS label
  FROM review_corpus
  WHERE text IS NOT NULL AND regexp_matches(text, '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
)
SELECT min(review_id) AS first_review_id, text, count(*) AS rows,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'positive') AS positive
FROM v WHERE label IN ('negative', 'positive')
GROUP BY text
HAVING count(*) FILTER (WHERE label = 'negative') > 0 AND count(*) FILTER (WHERE label = 'positive') > 0
