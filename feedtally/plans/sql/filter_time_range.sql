SELECT * FROM {event_facts}
WHERE window_start BETWEEN TIMESTAMP '2025-03-17 22:00:00' AND TIMESTAMP '2025-03-18 01:00:00'
