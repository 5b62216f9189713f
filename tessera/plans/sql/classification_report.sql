-- Per-label precision, recall, F1 and support of sentiment_use_v1 on held-out reviews, neutral dropped.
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
p AS (SELECT truth, prediction FROM pairs WHERE prediction <> 'neutral'),
conf AS (SELECT truth, prediction, count(*) AS pairs FROM p GROUP BY truth, prediction),
per AS (
  SELECT label, sum(support) AS support, sum(predicted) AS predicted, sum(correct) AS correct FROM (
    SELECT truth AS label, pairs AS support, 0 AS predicted, CASE WHEN truth = prediction THEN pairs ELSE 0 END AS correct FROM conf
    UNION ALL
    SELECT prediction, 0, pairs, 0 FROM conf) GROUP BY label),
rep AS (
  SELECT label,
         CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall,
         support, correct
  FROM per)
SELECT label, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       CAST(support AS BIGINT) AS support
FROM rep
