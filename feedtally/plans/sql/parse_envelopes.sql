SELECT frame_id, kind, did, time_us, operation, collection, rkey
FROM {envelopes}
WHERE doc IS NOT NULL
