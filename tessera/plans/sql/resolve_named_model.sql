-- The latest saved model per task and language, ties to the first name.
SELECT task, lang, model_name, labels,
       round(CAST(CAST(threshold AS FLOAT) AS DOUBLE), 6) AS threshold, threshold_label
FROM (SELECT *, row_number() OVER (PARTITION BY task, lang
                                   ORDER BY saved_at DESC, model_name COLLATE "C") AS rn
      FROM model_catalog)
WHERE rn = 1
