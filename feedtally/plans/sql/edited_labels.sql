-- The rows of all three dimension tables.
SELECT 'dim_event_type' AS dimension, code, label FROM dim_event_type
UNION ALL SELECT 'dim_content_type', code, label FROM dim_content_type
UNION ALL SELECT 'dim_language', code, label FROM dim_language
