-- Rows per corpus and split value; fake_news_articles has no split.
SELECT 'review_corpus' AS corpus, split, count(*) AS rows FROM review_corpus GROUP BY split
UNION ALL
SELECT 'news_corpus', split, count(*) FROM news_corpus GROUP BY split
UNION ALL
SELECT 'fake_news_articles', CAST(NULL AS VARCHAR), count(*) FROM fake_news_articles
