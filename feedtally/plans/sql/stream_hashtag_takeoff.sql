WITH adoptions AS (
    SELECT term AS hashtag, author, min(logged_at) AS adopted_at
    FROM {event_terms} WHERE kind = 'hashtag' GROUP BY ALL
)
SELECT hashtag, min(adopted_at) AS first_seen, list(adopted_at ORDER BY adopted_at)[5] AS takeoff_at
FROM adoptions
GROUP BY hashtag
HAVING count(*) >= 5
