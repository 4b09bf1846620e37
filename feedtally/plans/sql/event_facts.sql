SELECT window_start, window_start + INTERVAL 30 SECONDS AS window_end,
       event_type, lang, content_type, count(*) AS cnt
FROM {events}
GROUP BY ALL
