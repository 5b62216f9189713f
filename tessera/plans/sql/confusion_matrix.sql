-- (task, truth, prediction) pair counts of the three v1 models; sentiment keeps neutral.
WITH s AS (
  SELECT *, (labels IS NOT NULL AND probs IS NOT NULL AND len(labels) > 0
             AND len(labels) = len(probs)) AS usable
  FROM model_scores),
ex AS (SELECT score_id, unnest(labels) AS label, unnest(probs) AS prob FROM s WHERE usable),
top AS (
  SELECT score_id, label, prob FROM (
    SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY prob DESC, label) AS rn
    FROM ex WHERE prob IS NOT NULL AND label IS NOT NULL)
  WHERE rn = 1),
t AS (
  SELECT s.score_id, s.task, s.doc_id, s.model_name, s.scored_at, s.usable,
         top.label AS raw_prediction, top.prob AS confidence,
         c.threshold_label AS fallback,
         CASE WHEN c.threshold IS NOT NULL AND top.prob IS NOT NULL
                   AND top.prob < round(CAST(CAST(c.threshold AS FLOAT) AS DOUBLE), 6)
              THEN c.threshold_label ELSE top.label END AS prediction
  FROM s LEFT JOIN top USING (score_id) LEFT JOIN model_catalog c USING (model_name)),
latest AS (
  SELECT task, doc_id, model_name, score_id, scored_at, prediction, confidence, raw_prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY task, doc_id, model_name
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM t WHERE usable)
  WHERE rn = 1),
pairs AS (
  SELECT l.doc_id, lower(regexp_replace(r.label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS truth, l.prediction, l.raw_prediction, l.confidence
  FROM latest l JOIN review_corpus r ON l.doc_id = r.review_id
  WHERE l.model_name = 'sentiment_use_v1'
    AND lower(regexp_replace(r.label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('negative', 'positive')),
np AS (
  SELECT lower(regexp_replace(n.category, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS truth, l.raw_prediction AS prediction
  FROM latest l JOIN news_corpus n ON l.doc_id = n.article_id
  WHERE l.model_name = 'news_use_v1'
    AND list_contains((SELECT labels FROM model_catalog WHERE model_name = 'news_use_v1'),
                      lower(regexp_replace(n.category, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')))),
fp AS (
  SELECT lower(regexp_replace(a.label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS truth, l.raw_prediction AS prediction
  FROM latest l JOIN fake_news_articles a ON l.doc_id = a.article_id
  WHERE l.model_name = 'fakenews_use_v1'
    AND lower(regexp_replace(a.label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('fake', 'real'))
SELECT 'sentiment' AS task, truth, prediction, count(*) AS pairs FROM pairs GROUP BY truth, prediction
UNION ALL SELECT 'news', truth, prediction, count(*) FROM np GROUP BY truth, prediction
UNION ALL SELECT 'fake_news', truth, prediction, count(*) FROM fp GROUP BY truth, prediction
