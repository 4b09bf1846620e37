WITH per_minute AS (
    SELECT event_type, time_bucket(INTERVAL 1 MINUTE, event_ts) AS minute_start, count(*) AS cnt
    FROM {events} GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(sum(cnt) OVER (
        PARTITION BY event_type ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0) AS last_hour
    FROM per_minute
)
SELECT event_type, minute_start, cnt, last_hour / 60 AS baseline,
       cnt >= 10 AND 60 * cnt > 3 * last_hour AS is_spike
FROM compared
