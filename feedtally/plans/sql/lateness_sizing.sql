WITH arrivals AS (
    SELECT window_start + INTERVAL 30 SECONDS AS window_end,
           max(event_ts) OVER (
               ORDER BY time_bucket(INTERVAL 15 SECONDS, logged_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS newest_before
    FROM {events}
)
SELECT delay_seconds,
       count(window_end) AS events,
       count(*) FILTER (window_end + to_seconds(delay_seconds) <= newest_before) AS lost,
       lost / nullif(events, 0) AS lost_share
FROM unnest([0, 30, 60, 120, 300, 900, 3600]) AS delays(delay_seconds) LEFT JOIN arrivals ON true
GROUP BY delay_seconds
