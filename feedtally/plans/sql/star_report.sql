SELECT weekday_num, day_part,
       coalesce(kinds.label, event_type) AS event_label,
       coalesce(languages.label, 'Outro') AS language_label,
       contents.label AS content_label,
       count(*) AS cnt
FROM {events}
JOIN {dim_time} USING (window_start)
JOIN dim_content_type AS contents ON contents.code = content_type
LEFT JOIN dim_event_type AS kinds ON kinds.code = event_type
LEFT JOIN dim_language AS languages ON languages.code = lang
GROUP BY ALL
