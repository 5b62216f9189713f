-- Raw top label, confidence and the label after the model's abstention threshold.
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
  WHERE rn = 1)
SELECT score_id, task, doc_id, model_name, raw_prediction, confidence, prediction FROM t
