-- The stored posts in UTC, with their day and window; a null language is undetermined.
WITH in_utc AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts,
                      make_timestamp(epoch_us(ingest_ts)) AS ingest_ts,
                      coalesce(lang, 'und') AS lang),
           lang AS stored_lang
    FROM stored_posts
)
SELECT *, event_ts::DATE AS day, time_bucket(INTERVAL 30 SECONDS, event_ts) AS window_start
FROM in_utc
