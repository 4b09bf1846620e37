SELECT * EXCLUDE (logged_at, window_start) FROM {events}
