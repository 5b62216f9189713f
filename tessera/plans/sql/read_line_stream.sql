-- Every line, unchanged.
SELECT line_id, received_at, value FROM text_lines
