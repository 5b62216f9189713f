-- Requests per task value with null, empty, blank and distinct texts.
SELECT task,
       count(*) AS requests,
       count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE text = '') AS empty_text,
       count(*) FILTER (WHERE text <> '' AND regexp_full_match(text, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS blank_text,
       count(DISTINCT text) AS distinct_texts
FROM score_requests
GROUP BY task
