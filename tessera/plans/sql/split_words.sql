-- One row per single-space-separated token with its 0-based position.
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, words[pos] AS word
FROM (SELECT line_id, string_split(value, ' ') AS words FROM text_lines),
     LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
