WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY author ORDER BY epoch_us(event_ts)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute
    FROM (SELECT DISTINCT author, event_type, event_ts FROM {events} WHERE epoch_us(event_ts) > 0)
)
SELECT author, count(*) AS actions, max(in_minute) AS peak_actions,
       first(event_ts ORDER BY in_minute DESC, event_ts) AS peak_start
FROM loads
GROUP BY author
HAVING peak_actions >= 5
