-- The different follows between two different accounts.
SELECT DISTINCT did AS follower, record ->> '$.subject' AS followed
FROM {creates}
WHERE tipo = 'follow' AND json_type(doc, '$.did') = 'VARCHAR'
  AND json_type(record, '$.subject') = 'VARCHAR' AND follower <> followed
