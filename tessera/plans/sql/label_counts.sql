-- Rows per raw label value per corpus and split, ranked by count, ties by value (null last).
WITH c AS (
  SELECT 'review_corpus' AS corpus, split, label, count(*) AS count FROM review_corpus GROUP BY split, label
  UNION ALL
  SELECT 'news_corpus', split, category, count(*) FROM news_corpus GROUP BY split, category
  UNION ALL
  SELECT 'fake_news_articles', CAST(NULL AS VARCHAR), label, count(*) FROM fake_news_articles GROUP BY label
)
SELECT corpus, split, label, count,
       CAST(row_number() OVER (PARTITION BY corpus, split
                               ORDER BY count DESC, label COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank
FROM c
