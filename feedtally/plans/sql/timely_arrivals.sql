-- Of the enclosing query's `arrivals`, delivered day by day, those whose window was still open.
SELECT * FROM arrivals
QUALIFY coalesce(
    window_start + INTERVAL 90 SECONDS > max(event_ts) OVER (
        ORDER BY logged_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    true)
