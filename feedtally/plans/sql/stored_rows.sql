-- Every row that the processing job stores, with its count and its main text.
SELECT 'posts' AS table_name, window_start, 1 AS cnt, text FROM {events} WHERE event_type = 'post'
UNION ALL SELECT 'event_facts', window_start, cnt, event_type FROM {event_facts}
UNION ALL SELECT kind || '_facts', window_start, cnt, term FROM {stored_term_facts}
