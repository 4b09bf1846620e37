WITH hourly AS (
    SELECT lang, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start, count(*) AS cnt
    FROM {posts} GROUP BY ALL
),
trained AS (
    SELECT DISTINCT lang FROM hourly
    WHERE hour_start >= TIMESTAMP '2025-03-01' AND hour_start < TIMESTAMP '2025-03-13'
),
series AS (
    SELECT lang, hour_start, coalesce(cnt, 0) AS cnt, hour_start < TIMESTAMP '2025-03-13' AS is_past
    FROM (SELECT lang, unnest(range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-15', INTERVAL 1 HOUR))
                           AS hour_start
          FROM trained)
    LEFT JOIN hourly USING (lang, hour_start)
)
SELECT lang, ahead.hour_start, ahead.cnt AS actual, median(past.cnt) AS forecast
FROM series AS ahead JOIN series AS past USING (lang)
WHERE past.is_past AND NOT ahead.is_past
  AND abs(hour(past.hour_start) - hour(ahead.hour_start)) IN (0, 1, 23)
GROUP BY ALL
