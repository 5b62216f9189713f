-- The review table with every column as text.
SELECT CAST(review_id AS VARCHAR) AS review_id, text, label, split FROM review_corpus
