SELECT (row_number() OVER (ORDER BY event_ts DESC, event_id DESC))::INTEGER AS place,
       event_id, event_ts, author, stored_lang AS lang, content_type, text
FROM {posts}
WHERE event_ts BETWEEN TIMESTAMP '2025-03-14 21:00:00' AND TIMESTAMP '2025-03-15 00:00:00'
QUALIFY place <= 100
