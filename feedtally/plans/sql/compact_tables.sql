WITH arrivals AS {events},
-- A post is its own key. Each delivery writes every key that it changes once.
written AS (
    SELECT 'posts' AS table_name, event_ts::DATE AS day, logged_at::DATE AS delivery,
           [msg_id::VARCHAR] AS row_key
    FROM arrivals WHERE event_type = 'post'
    UNION
    SELECT 'event_facts', window_start::DATE, logged_at::DATE,
           [window_start::VARCHAR, event_type, lang, content_type]
    FROM {timely_arrivals}
)
SELECT table_name, day,
       count(DISTINCT delivery) AS versions_before, count(*) AS rows_before,
       1::BIGINT AS versions_after, count(DISTINCT row_key) AS rows_after
FROM written GROUP BY ALL
