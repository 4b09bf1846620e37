SELECT DISTINCT msg_id, kind, term AS found, event_ts, author
FROM {event_terms} AS used
WHERE EXISTS {covering_entries}
