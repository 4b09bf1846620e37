WITH arrivals AS {events}
SELECT window_start, event_type, lang, content_type, count(*) AS cnt
FROM {timely_arrivals}
GROUP BY ALL
