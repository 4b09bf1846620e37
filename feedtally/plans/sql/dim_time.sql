SELECT DISTINCT
       window_start,
       window_start::DATE AS day,
       hour(window_start)::INTEGER AS hour,
       dayofweek(window_start)::INTEGER AS weekday_num,
       dayname(window_start) AS weekday,
       ['madrugada', 'manha', 'tarde', 'noite'][hour(window_start) // 6 + 1] AS day_part
FROM {events}
