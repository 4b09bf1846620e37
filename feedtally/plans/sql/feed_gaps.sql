WITH filled AS (SELECT DISTINCT window_start FROM {events} WHERE epoch_us(event_ts) > 0)
SELECT lag(window_start) OVER (ORDER BY window_start) + INTERVAL 30 SECONDS AS gap_start,
       window_start AS gap_end,
       date_diff('second', gap_start, gap_end) // 30 AS empty_windows
FROM filled
QUALIFY empty_windows >= 10
