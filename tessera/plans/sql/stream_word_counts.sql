-- Single-space tokens of the line table per 5-second window of arrival time.
SELECT to_timestamp(floor(epoch_us(received_at) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(received_at) / 5000000) * 5 + 5) AS window_end,
       word, count(*) AS count
FROM (SELECT received_at, unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY ALL
