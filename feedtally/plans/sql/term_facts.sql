SELECT window_start, window_start + INTERVAL 30 SECONDS AS window_end,
       lang, kind, term, count(*) AS cnt
FROM {event_terms}
GROUP BY ALL
