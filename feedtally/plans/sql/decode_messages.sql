SELECT msg_id, tipo, did, epoch_seconds AS "timestamp", texto, to_json(langs)::VARCHAR AS langs,
       embed_tipo
FROM {messages}
