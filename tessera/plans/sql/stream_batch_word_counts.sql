-- The line table read as one micro-batch: every single-space token counted.
SELECT CAST(0 AS BIGINT) AS batch, word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word
