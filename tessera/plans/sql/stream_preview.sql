-- The line table read as one micro-batch: its ten most frequent tokens, ranked.
SELECT CAST(0 AS BIGINT) AS batch, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank FROM (
    SELECT word, count(*) AS count
    FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY word))
WHERE rank <= 10
