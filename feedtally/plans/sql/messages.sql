-- Every log entry with its six fields, its event time and the reason, if any, to reject it.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM topic_messages
),
decoded AS (
    SELECT msg_id,
           make_timestamp(epoch_us(logged_at)) AS logged_at,
           payload,
           coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           doc ->> '$.tipo' AS tipo,
           doc ->> '$.did' AS did,
           CASE WHEN json_type(doc, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.timestamp' AS DOUBLE) END AS epoch_seconds,
           doc ->> '$.texto' AS texto,
           CASE WHEN json_type(doc, '$.langs') = 'ARRAY' THEN doc ->> '$.langs[*]' END AS langs,
           doc ->> '$.embed_tipo' AS embed_tipo
    FROM parsed
)
SELECT *,
       CASE WHEN epoch_seconds >= -62135596800 AND epoch_seconds < 253402300800
            THEN make_timestamp((epoch_seconds * 1000000)::BIGINT) END AS event_ts,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN tipo IS NULL THEN 'no_type'
            WHEN did IS NULL THEN 'no_author'
            WHEN event_ts IS NULL THEN 'bad_time' END AS reason
FROM decoded
