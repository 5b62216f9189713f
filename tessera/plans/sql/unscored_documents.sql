-- Expected v1 scorings without any usable score row, with their failed attempts.
WITH expected AS (
  SELECT 'sentiment' AS task, review_id AS doc_id, 'sentiment_use_v1' AS model_name FROM review_corpus WHERE split = 'test'
  UNION ALL SELECT 'news', article_id, 'news_use_v1' FROM news_corpus WHERE split = 'test'
  UNION ALL SELECT 'fake_news', article_id, 'fakenews_use_v1' FROM fake_news_articles),
s AS (
  SELECT task, doc_id, model_name,
         bool_or(labels IS NOT NULL AND probs IS NOT NULL AND len(labels) > 0 AND len(labels) = len(probs)) AS any_usable,
         count(*) FILTER (WHERE NOT (labels IS NOT NULL AND probs IS NOT NULL AND len(labels) > 0 AND len(labels) = len(probs))) AS failed
  FROM model_scores GROUP BY ALL)
SELECT e.task, e.doc_id, e.model_name, CAST(coalesce(s.failed, 0) AS BIGINT) AS failed_attempts
FROM expected e LEFT JOIN s USING (task, doc_id, model_name)
WHERE NOT coalesce(s.any_usable, false)
