WITH in_use AS (
    SELECT dimension, code, count(*) AS events
    FROM (SELECT unnest(['dim_event_type', 'dim_language', 'dim_content_type']) AS dimension,
                 unnest([event_type, lang, content_type]) AS code
          FROM {events})
    GROUP BY ALL
)
SELECT dimension, code, label, coalesce(events, 0) AS events
FROM {init_warehouse} LEFT JOIN in_use USING (dimension, code)
