WITH paused AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY author ORDER BY event_ts)
                         + INTERVAL 30 MINUTES AS after_pause
    FROM {events}
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY author ORDER BY event_ts) AS visit
    FROM paused
)
SELECT author, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events,
       count(*) FILTER (event_type = 'post') AS posts
FROM numbered
GROUP BY author, visit
