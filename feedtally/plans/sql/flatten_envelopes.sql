WITH typed AS (SELECT *, CASE WHEN tipo = 'post' THEN record END AS post FROM {creates})
SELECT tipo,
       did,
       time_us::DOUBLE / 1000000 AS "timestamp",
       post ->> '$.text' AS texto,
       CASE WHEN json_type(post, '$.langs') = 'ARRAY' THEN post ->> '$.langs' END AS langs,
       post ->> '$.embed."$type"' AS embed_tipo
FROM typed
