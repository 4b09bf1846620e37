WITH arrivals AS (SELECT * FROM {event_terms} WHERE kind = 'word')
SELECT window_start, window_start + INTERVAL 30 SECONDS AS window_end, lang, term AS word,
       count(*) AS cnt
FROM {timely_arrivals}
WHERE window_start + INTERVAL 90 SECONDS <= (SELECT max(event_ts) FROM arrivals)
GROUP BY window_start, lang, term
QUALIFY row_number() OVER (PARTITION BY window_start, lang ORDER BY cnt DESC, term) <= 50
