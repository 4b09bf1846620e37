WITH uses AS (
    SELECT term AS hashtag, event_ts, unnest(range(5)) AS minutes_back
    FROM {event_terms} AS used
    WHERE kind = 'hashtag' AND NOT EXISTS {covering_entries}
),
counts AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) - to_minutes(minutes_back) AS window_start,
           hashtag, count(*) AS cnt
    FROM uses GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 MINUTES AS window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, hashtag))::INTEGER AS place,
       hashtag, cnt
FROM counts
QUALIFY place <= 15
