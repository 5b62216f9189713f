-- Sessions of each author: posts at most 30 minutes after the one before, re-delivered posts once.
WITH m AS (SELECT DISTINCT msg_id, payload, received_at FROM post_messages),
v0 AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM m),
j AS (SELECT *, coalesce(json_type(pj) = 'OBJECT', false) AS ok FROM v0),
p AS (
  SELECT msg_id, received_at, payload,
         CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT ok THEN 'malformed' END AS error,
         CASE WHEN ok AND json_type(pj, '$.id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(pj, '$.id') AS BIGINT) END AS post_id,
         CASE WHEN ok THEN try_strptime(json_extract_string(pj, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') END AS created_at,
         CASE WHEN ok THEN json_extract_string(pj, '$.lang') END AS lang,
         CASE WHEN ok THEN json_extract_string(pj, '$.user.screen_name') END AS screen_name,
         CASE WHEN ok THEN json_extract_string(pj, '$.text') END AS text,
         CASE WHEN ok THEN json_extract_string(pj, '$.extended_tweet.full_text') END AS full_text,
         CASE WHEN ok THEN list_contains(json_keys(pj), 'retweeted_status') END AS has_retweet_key,
         coalesce(ok AND json_type(pj, '$.user') = 'OBJECT', false) AS has_user
  FROM j),
v AS (
  SELECT *, coalesce(full_text, text) AS post_text,
         has_user AND lang IS NOT NULL AND coalesce(full_text, text) IS NOT NULL AS valid
  FROM p),
once AS (
  SELECT screen_name, created_at FROM v
  WHERE valid AND created_at IS NOT NULL AND screen_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coalesce('p' || post_id, 'm' || msg_id) ORDER BY msg_id) = 1),
g AS (
  SELECT *, CASE WHEN created_at - lag(created_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM once WINDOW w AS (PARTITION BY screen_name ORDER BY created_at)),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY screen_name ORDER BY created_at RANGE UNBOUNDED PRECEDING) AS session FROM g)
SELECT screen_name, min(created_at) AS first_post_at, max(created_at) AS last_post_at, count(*) AS posts
FROM s GROUP BY screen_name, session
