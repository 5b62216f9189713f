-- First hours of bursts: more posts on a phrase than in an average hour of the day before, by three deviations.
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
  SELECT msg_id, created_at,
         list_transform(regexp_extract_all(post_text, '[\p{L}\p{N}]+'), lambda w: lower(w)) AS toks
  FROM v WHERE valid AND lang = 'en' AND NOT has_retweet_key AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coalesce('p' || post_id, 'm' || msg_id) ORDER BY msg_id) = 1),
ph AS (
  SELECT phrase_id, phrase, list_transform(regexp_extract_all(phrase, '[\p{L}\p{N}]+'), lambda w: lower(w)) AS ptoks
  FROM tracked_phrases WHERE active),
h AS (
  SELECT phrase_id, phrase, CAST(floor(epoch(created_at) / 3600) AS BIGINT) AS hour, count(*) AS posts
  FROM ph JOIN once ON len(ptoks) > 0 AND list_has_all(toks, ptoks) GROUP BY ALL),
u AS (
  SELECT a.phrase_id, a.phrase, a.hour, a.posts, coalesce(sum(b.posts), 0) / 24.0 AS usual
  FROM h a LEFT JOIN h b ON b.phrase_id = a.phrase_id AND b.hour BETWEEN a.hour - 24 AND a.hour - 1
  GROUP BY ALL),
high AS (
  SELECT * FROM u WHERE posts > usual + 3 * sqrt(usual) AND hour >= (SELECT min(hour) FROM h) + 24)
SELECT phrase_id, phrase, to_timestamp(hour * 3600) AS hour_start, posts, usual
FROM high a WHERE NOT EXISTS (SELECT 1 FROM high b WHERE b.phrase_id = a.phrase_id AND b.hour = a.hour - 1)
