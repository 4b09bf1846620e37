SELECT msg_id, tipo, embed_tipo, content_type FROM {messages} JOIN {events} USING (msg_id)
