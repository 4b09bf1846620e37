SELECT msg_id, logged_at, event_ts FROM {messages}
