WITH tagged AS (
    SELECT DISTINCT term AS hashtag, event_id, event_ts, author,
           time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start
    FROM {post_terms} WHERE kind = 'hashtag'
)
SELECT hashtag, count(*) AS posts, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       first(author ORDER BY event_ts, author) AS first_author,
       count(DISTINCT hour_start) AS active_hours,
       first(hour_start ORDER BY in_hour DESC, hour_start) AS peak_hour,
       max(in_hour) AS peak_posts
FROM (SELECT *, count(*) OVER (PARTITION BY hashtag, hour_start) AS in_hour FROM tagged)
GROUP BY hashtag
