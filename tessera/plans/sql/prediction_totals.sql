-- Usable scorings by task, model, label and day, with all subtotals.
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
d AS (SELECT *, CAST(scored_at AS DATE) AS day FROM t WHERE usable)
SELECT CASE WHEN grouping(task, model_name, prediction, day) = 15 THEN 'total' ELSE
         concat_ws(',', CASE WHEN grouping(task) = 0 THEN 'task' END,
                   CASE WHEN grouping(model_name) = 0 THEN 'model_name' END,
                   CASE WHEN grouping(prediction) = 0 THEN 'prediction' END,
                   CASE WHEN grouping(day) = 0 THEN 'day' END) END AS level,
       task, model_name, prediction, day, CAST(count(*) AS BIGINT) AS scorings,
       count(DISTINCT {'task': task, 'doc_id': doc_id}) AS documents
FROM d GROUP BY CUBE (task, model_name, prediction, day) HAVING count(*) > 0
