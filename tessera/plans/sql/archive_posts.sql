-- Every distinct message with a payload, unchanged.
SELECT DISTINCT msg_id, msg_key, received_at, payload FROM post_messages WHERE payload IS NOT NULL
