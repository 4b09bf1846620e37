-- Every raw frame with its JSON fields. `doc` is null unless the payload is an object.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS value FROM feed_frames
),
objects AS (SELECT *, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS doc FROM parsed)
SELECT frame_id,
       make_timestamp(epoch_us(received_at)) AS received_at,
       payload,
       doc,
       doc ->> '$.kind' AS kind,
       doc ->> '$.did' AS did,
       coalesce(CASE WHEN json_type(doc, '$.time_us') IN ('BIGINT', 'UBIGINT')
                     THEN try_cast(doc ->> '$.time_us' AS BIGINT) END, 0) AS time_us,
       doc ->> '$.commit.operation' AS operation,
       doc ->> '$.commit.collection' AS collection,
       doc ->> '$.commit.rkey' AS rkey,
       doc -> '$.commit.record' AS record
FROM objects
