WITH paused AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY text ORDER BY event_ts)
                         + INTERVAL 600 SECONDS AS after_pause
    FROM {posts} WHERE length(text) >= 20
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY text ORDER BY event_ts) AS run
    FROM paused
)
SELECT text, min(event_ts) AS run_start, max(event_ts) AS run_end, count(*) AS posts,
       count(DISTINCT author) AS authors
FROM numbered
GROUP BY text, run
HAVING authors >= 3
