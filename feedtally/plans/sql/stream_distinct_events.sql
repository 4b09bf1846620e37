SELECT window_start, event_type, count(*) AS cnt
FROM (SELECT DISTINCT * EXCLUDE (msg_id, logged_at) FROM {events})
GROUP BY ALL
