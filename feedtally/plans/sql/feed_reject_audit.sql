SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN kind IS DISTINCT FROM 'commit' THEN 'not_commit'
            WHEN operation IS DISTINCT FROM 'create' THEN 'not_create'
            WHEN collection IS NULL OR collection NOT IN {collections} THEN 'other_collection'
            WHEN did IS NULL THEN 'no_author'
            ELSE 'accepted' END AS outcome,
       count(*) AS frames,
       count(DISTINCT frame_id) AS distinct_frames
FROM {envelopes}
GROUP BY hour_start, outcome
