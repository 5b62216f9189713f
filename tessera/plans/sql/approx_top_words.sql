-- The 100 most frequent lower-cased letter-and-digit words of cleaned originals (exact counts).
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
o AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(post_text,
              '@[\p{L}\p{N}_]*', '', 'g'), 'https?://[A-Za-z0-9./]*', '', 'g'), '\n', '', 'g'),
              '[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}\x{2702}-\x{27B0}]', '', 'g') AS clean_text,
         list_distinct(list_transform(regexp_extract_all(post_text, '[\p{L}\p{N}]+'), lambda w: lower(w))) AS toks
  FROM v WHERE valid),
e AS (SELECT * FROM o WHERE lang = 'en' AND NOT has_retweet_key),
ph AS (
  SELECT phrase_id, phrase, list_distinct(list_transform(regexp_extract_all(phrase, '[\p{L}\p{N}]+'), lambda w: lower(w))) AS ptoks
  FROM tracked_phrases WHERE active),
ph1 AS (SELECT * FROM ph WHERE len(ptoks) > 0)
SELECT CAST(row_number() OVER (ORDER BY count_estimate DESC, word) AS INTEGER) AS rank, word, count_estimate
FROM (SELECT word, count(*) AS count_estimate
      FROM (SELECT unnest(list_transform(regexp_extract_all(clean_text, '[\p{L}\p{N}]+'), lambda w: lower(w))) AS word FROM e)
      GROUP BY word)
ORDER BY count_estimate DESC, word LIMIT 100
