SELECT did, collection, rkey, operation, time_us, record ->> '$.text' AS text
FROM {envelopes}
WHERE kind = 'commit' AND operation IN ('create', 'update', 'delete')
  AND did IS NOT NULL AND collection IS NOT NULL AND rkey IS NOT NULL
QUALIFY operation <> 'delete' AND row_number() OVER (
    PARTITION BY did, collection, rkey
    ORDER BY time_us DESC, list_position(['delete', 'update', 'create'], operation), frame_id DESC
) = 1
