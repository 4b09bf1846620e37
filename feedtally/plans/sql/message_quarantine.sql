SELECT msg_id, logged_at, reason, payload FROM {messages} WHERE reason IS NOT NULL
