-- Requests, scorable requests and distinct texts per task value and UTC hour.
SELECT task, date_trunc('hour', timezone('UTC', requested_at)) AS hour_start,
       count(*) AS requests,
       count(*) FILTER (WHERE text IS NOT NULL AND text <> '') AS scorable,
       count(DISTINCT text) AS distinct_texts
FROM score_requests
GROUP BY ALL
