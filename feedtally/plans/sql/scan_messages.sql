SELECT msg_id, logged_at, payload FROM {messages}
