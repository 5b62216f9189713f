-- Each normalised label's count and share (half up, one decimal) of a corpus's valid rows.
WITH v AS (
  SELECT 'review_corpus' AS corpus, lower(regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS label
  FROM review_corpus WHERE text IS NOT NULL AND regexp_matches(text, '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  UNION ALL
  SELECT 'news_corpus', lower(regexp_replace(category, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
  FROM news_corpus WHERE description IS NOT NULL AND regexp_matches(description, '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  UNION ALL
  SELECT 'fake_news_articles', lower(regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
  FROM fake_news_articles WHERE text IS NOT NULL AND regexp_matches(text, '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
),
c AS (
  SELECT corpus, label, count(*) AS count FROM v
  WHERE (corpus = 'review_corpus' AND label IN ('negative', 'positive'))
     OR (corpus = 'news_corpus' AND label IN ('politics', 'business', 'sport', 'science', 'culture', 'health'))
     OR (corpus = 'fake_news_articles' AND label IN ('fake', 'real'))
  GROUP BY corpus, label
)
SELECT corpus, label, count,
       CAST((2000 * count + total) // (2 * total) AS DOUBLE) / 10.0 AS share_pct
FROM (SELECT *, sum(count) OVER (PARTITION BY corpus) AS total FROM c)
