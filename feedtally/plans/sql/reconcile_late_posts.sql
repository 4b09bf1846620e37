SELECT window_start, lang, content_type, every.cnt AS stored, coalesce(timely.cnt, 0) AS counted
FROM {event_facts} AS every
LEFT JOIN {stream_late_data} AS timely USING (window_start, event_type, lang, content_type)
WHERE event_type = 'post' AND every.cnt IS DISTINCT FROM timely.cnt
