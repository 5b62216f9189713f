-- Unusable scorings with the first applying reason.
SELECT score_id, reason FROM (
  SELECT s.score_id,
         CASE WHEN s.labels IS NULL THEN 'null_labels'
              WHEN s.probs IS NULL THEN 'null_probs'
              WHEN len(s.labels) <> len(s.probs) OR len(s.labels) = 0 THEN 'length_mismatch'
              WHEN c.model_name IS NULL THEN 'unknown_model'
              WHEN list_sort(list_distinct(s.labels)) <> list_sort(list_distinct(c.labels)) THEN 'label_set_mismatch'
              WHEN list_count(s.probs) < len(s.probs) OR abs(list_sum(s.probs) - 1) > 0.01 THEN 'bad_sum'
         END AS reason
  FROM model_scores s LEFT JOIN model_catalog c USING (model_name))
WHERE reason IS NOT NULL
