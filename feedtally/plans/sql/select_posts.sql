SELECT * FROM {clean_events} WHERE event_type = 'post'
