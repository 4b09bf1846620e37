WITH used AS (
    SELECT unnest(['dim_event_type', 'dim_language', 'dim_content_type']) AS dimension,
           unnest([event_type, lang, content_type]) AS code,
           event_ts
    FROM {events}
)
SELECT dimension, code, count(*) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM used ANTI JOIN {edited_labels} USING (dimension, code)
GROUP BY ALL
