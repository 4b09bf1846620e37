SELECT 'posts' AS table_name,
       sha256(to_json([msg_id::VARCHAR, epoch_us(event_ts)::VARCHAR, author]))[:32] AS row_id,
       event_ts AS row_time
FROM {events} WHERE event_type = 'post'
UNION ALL
SELECT 'event_facts',
       sha256(to_json([epoch_us(window_start)::VARCHAR, event_type, lang, content_type]))[:32],
       window_start
FROM {event_facts}
