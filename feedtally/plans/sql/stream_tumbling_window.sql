SELECT window_start, window_start + INTERVAL 30 SECONDS AS window_end, count(*) AS cnt
FROM {events}
WHERE window_start + INTERVAL 90 SECONDS <= (SELECT max(event_ts) FROM {events})
GROUP BY ALL
