SELECT msg_id, tipo, did, event_ts FROM {messages} WHERE reason IS NULL
