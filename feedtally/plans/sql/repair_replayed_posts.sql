SELECT event_id, ingest_ts, day, count(*) OVER same_post AS copies
FROM {posts}
WINDOW same_post AS (PARTITION BY event_ts, event_type, author, stored_lang, content_type, text)
QUALIFY row_number() OVER (same_post ORDER BY ingest_ts, event_id) = 1
