SELECT msg_id, tipo, langs[1] AS first_tag, lang FROM {messages} JOIN {events} USING (msg_id)
