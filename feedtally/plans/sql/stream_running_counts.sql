WITH arrivals AS (SELECT * FROM {event_terms} WHERE kind = 'hashtag')
SELECT DISTINCT window_start, lang, term AS hashtag,
       count(*) OVER (PARTITION BY window_start, lang, term ORDER BY logged_at::DATE) AS cnt
FROM {timely_arrivals}
